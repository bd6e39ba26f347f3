"""Spark MLlib models trained on the published fights.

Predictors train on fights before ``cutoff`` and score those on or after it, so their output also
serves as a holdout evaluation. Every feature is a bounded ratio or log-scaled, so a corrupt value
cannot dominate a fit. A fit that reaches ``max_iterations`` emits a convergence warning.
"""

import warnings
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ringside.analytics.bouts import (
    FINISH_TYPE_EXPR,
    FINISH_TYPES,
    IS_DECIDED,
    fighter_bouts,
    opponent_value,
    fighter_value,
)
from ringside.analytics.careers import with_prior_totals
from ringside.functions.sql import literals
from ringside.operators.columns import derive, aggregate_by
from ringside.workspace import materialize

HOLDOUT_START_DATE = date(2022, 1, 1)
MAX_ITERATIONS = 100
_MIN_PROBABILITY = 1e-9


def _smoothed_ratio(
    numerator: str, denominator: str, prior: float, weight: float
) -> str:
    """Return SQL for a ratio smoothed to ``prior`` by pseudocount ``weight``, clamped to [0, 1]."""
    ratio = f"(coalesce(double({numerator}), 0) + {prior * weight}) / (greatest({denominator}, 0D) + {weight})"
    return f"least(greatest({ratio}, 0D), 1D)"


def _logit(probability: str) -> str:
    return f"ln(({probability} + 0.001) / (1.001 - {probability}))"


def predict_winner(
    fights: DataFrame, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return ``first_won`` and its predicted ``probability`` for decided fights from ``cutoff`` on.

    Uses logistic regression on differences in career statistics as of the day before the fight.
    """
    bouts = fighter_bouts(
        fights, decided=IS_DECIDED, kd_against=opponent_value("kd_{}")
    ).select(
        *("fight_link", "side", "date", "fighter", "result", "decided"),
        *("sig_landed", "sig_absorbed", "kd", "kd_against"),
    )
    sig_total = "double(sig_landed) + sig_absorbed"
    prior_totals = with_prior_totals(
        bouts,
        n_bouts="1",
        n_wins="int(result = 'W')",
        n_decided="int(result IN ('W', 'L'))",
        dominance=f"nvl2({sig_total}, {_smoothed_ratio('sig_landed', sig_total, 0.5, 2)}, NULL)",
        n_counted=f"int({sig_total} IS NOT NULL)",
        kd_scored="double(kd)",
        kd_seen="double(kd) + kd_against",
    )
    features = [
        _logit(_smoothed_ratio("n_wins", "n_decided", 0.5, 4)),
        _smoothed_ratio("dominance", "n_counted", 0.5, 1),
        _smoothed_ratio("dominance", "n_counted", 0.5, 6),
        _smoothed_ratio("kd_scored", "kd_seen", 0.5, 4),
        "ln(1 + n_bouts)",
    ]
    feature_diffs = ", ".join(
        f"sum(IF(side = 1, 1, -1) * {feature})" for feature in features
    )
    examples = aggregate_by(
        prior_totals.filter("decided"),
        ["fight_link", "date"],
        label="count_if(side = 1 AND result = 'W')",
        inputs=f"array({feature_diffs})",
    )
    return _fit_and_predict(
        examples, cutoff, 2, len(features), max_iterations
    ).selectExpr("fight_link", "label = 1 AS first_won", "chances[1] AS probability")


def predict_method(
    fights: DataFrame, cutoff: date, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the actual ``ending`` and finish type probabilities for fights from ``cutoff`` on.

    Uses multinomial logistic regression on the scheduled duration and both fighters' prior finish
    rates, strike targets and control time.
    """
    bouts = fighter_bouts(
        fights, ending=FINISH_TYPE_EXPR, scheduled="scheduled_seconds"
    ).select(
        *("fight_link", "date", "fighter", "result", "ending", "scheduled"),
        *("sig_head", "sig_body", "sig_leg", "ctrl_seconds", "fight_seconds"),
    )
    has_control_time = "ctrl_seconds > 0 AND ctrl_seconds <= fight_seconds"
    prior_totals = with_prior_totals(
        bouts,
        n_bouts="1",
        n_wins="int(result = 'W')",
        n_ko="int(ending = 'ko')",
        n_submission="int(ending = 'submission')",
        n_ko_wins="int(result = 'W' AND ending = 'ko')",
        n_submission_wins="int(result = 'W' AND ending = 'submission')",
        to_head="double(sig_head)",
        to_body="double(sig_body)",
        to_any="double(sig_head) + sig_body + sig_leg",
        in_control=f"IF({has_control_time}, double(ctrl_seconds), 0)",
        in_fights=f"IF({has_control_time}, double(fight_seconds), 0)",
    )
    features = [
        _smoothed_ratio("n_ko", "n_bouts", 0.3, 6),
        _smoothed_ratio("n_submission", "n_bouts", 0.2, 6),
        _smoothed_ratio("n_ko_wins", "n_wins", 0.3, 3),
        _smoothed_ratio("n_submission_wins", "n_wins", 0.2, 3),
        _smoothed_ratio("to_head", "to_any", 0.5, 20),
        _smoothed_ratio("to_body", "to_any", 0.25, 20),
        _smoothed_ratio("in_control", "in_fights", 0.2, 300),
        "ln(1 + coalesce(double(scheduled), 0))",
        "int(scheduled IS NULL)",
    ]
    examples = aggregate_by(
        prior_totals.filter("ending IS NOT NULL"),
        ["fight_link", "date", "ending"],
        label=f"array_position(array({literals(FINISH_TYPES)}), ending) - 1",
        inputs=f"array({', '.join(f'avg({feature})' for feature in features)})",
    )
    return _fit_and_predict(
        examples, cutoff, len(FINISH_TYPES), len(features), max_iterations
    ).selectExpr(
        "fight_link",
        "ending",
        *(f"chances[{i}] AS p_{name}" for i, name in enumerate(FINISH_TYPES)),
    )


def _fit_and_predict(
    examples: DataFrame,
    cutoff: date,
    n_classes: int,
    n_features: int,
    max_iterations: int,
) -> DataFrame:
    """Train on examples before ``cutoff`` and add class probabilities (``chances``) to the rest."""
    examples = materialize(examples, "examples")
    # Add one all-zero example per class so that unseen classes still get a nonzero probability.
    dummy_rows = examples.sparkSession.range(n_classes, numPartitions=1).selectExpr(
        "id AS label", f"array_repeat(0D, {n_features}) AS inputs"
    )
    training = (
        examples.filter(f"date < DATE '{cutoff}'")
        .select("label", "inputs")
        .union(dummy_rows)
    )
    regression = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=max_iterations)
    model = regression.fit(_with_features(training))
    _warn_if_not_converged(model.summary.totalIterations, max_iterations)
    scored = model.transform(
        _with_features(examples.filter(f"date >= DATE '{cutoff}'"))
    )
    smoothing_expr = (
        f"p -> p * (1 - {n_classes * _MIN_PROBABILITY}) + {_MIN_PROBABILITY}"
    )
    scored = scored.withColumn("chances", vector_to_array("probability"))
    return derive(scored, chances=f"transform(chances, {smoothing_expr})")


def impute_control_time(fights: DataFrame, cutoff: date) -> DataFrame:
    """Impute missing control time, and also estimate it for holdout bouts from ``cutoff`` on.

    A linear regression predicts the fraction of the fight spent in control. Its main feature is
    non-significant strikes, which are mostly landed from a controlling position.
    """
    bouts = fighter_bouts(
        fights,
        clocked=f"contains({fighter_value('ctrl_{}')}, ':')",
        ending=FINISH_TYPE_EXPR,
    )
    non_sig = "double(total_landed) - sig_landed"
    sig_total = "double(sig_head) + sig_body + sig_leg"
    non_sig_rate = _smoothed_ratio(non_sig, "fight_seconds", 0.02, 10)
    features = [
        non_sig_rate,
        f"sqrt({non_sig_rate})",
        _smoothed_ratio(non_sig, "total_landed", 0.3, 2),
        _smoothed_ratio("sig_landed", "fight_seconds", 0.05, 10),
        _smoothed_ratio("sig_head", sig_total, 0.5, 5),
        _smoothed_ratio("sig_body", sig_total, 0.25, 5),
        "int(result <=> 'W')",
        *(
            f"int(result <=> 'W' AND ending <=> '{name}')"
            for name in ("ko", "submission")
        ),
    ]
    is_recorded = "clocked AND ctrl_seconds >= 0 AND ctrl_seconds <= fight_seconds"
    examples = bouts.dropna(
        subset=["date", "fight_seconds", "sig_landed", "total_landed"]
    )
    examples = examples.selectExpr(
        *("fight_link", "side", "fight_seconds"),
        f"IF({is_recorded}, ctrl_seconds, NULL) AS recorded_seconds",
        f"({is_recorded} AND date < DATE '{cutoff}') IS TRUE AS teaches",
        "IF(teaches, try_divide(recorded_seconds, fight_seconds), NULL) AS label",
        f"array({', '.join(features)}) AS inputs",
    )
    examples = materialize(examples, "examples")
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    inference_rows = _with_features(examples.filter("NOT teaches"))
    if min_label == max_label:
        predictions = derive(inference_rows, prediction=f"{min_label or 0}D")
    else:
        regression = LinearRegression(
            solver="normal", regParam=1e-6, weightCol="fight_seconds"
        )
        training = _with_features(examples.filter("label IS NOT NULL"))
        predictions = regression.fit(training).transform(inference_rows)
    return predictions.selectExpr(
        *("fight_link", "side", "recorded_seconds"),
        "least(greatest(prediction, 0D), 1D) * fight_seconds AS estimated_seconds",
    )


def fighter_styles(
    bouts: DataFrame,
    n_styles: int = 4,
    seed: int = 7,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster fighters by the shares of their significant strikes that land on each target."""
    targets = ("head", "body", "leg")
    sums = aggregate_by(
        bouts, ["fighter"], **{t: f"sum(double(sig_{t}))" for t in targets}
    )
    total = " + ".join(targets)
    shares = sums.filter(f"{total} > 0").selectExpr(
        "fighter", *(f"{t} / ({total}) AS {t}_share" for t in targets)
    )
    shares = materialize(shares, "shares")
    if shares.isEmpty():
        return derive(shares, style="0")
    points = _with_features(
        derive(shares, inputs=f"array({', '.join(shares.columns[1:])})")
    )
    k_means = KMeans(
        k=n_styles, seed=seed, maxIter=max_iterations, tol=1e-3, predictionCol="style"
    )
    model = k_means.fit(points)
    _warn_if_not_converged(model.summary.numIter, max_iterations)
    return model.transform(points).drop("inputs", "features")


def _warn_if_not_converged(iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        message = (
            f"The fit stopped after {iterations} iterations and may not have converged"
        )
        warnings.warn(message, RuntimeWarning, stacklevel=3)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("inputs"))

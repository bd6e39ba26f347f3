"""Test that the models outperform naive baselines on held-out fights without target leakage."""

from collections import Counter
from datetime import date
from math import log
from statistics import mean

import numpy as np
import pytest

from ringside.analytics import models
from ringside.analytics.bouts import (
    FINISH_TYPE_EXPR,
    HAS_TWO_FIGHTERS,
    IS_DECIDED,
    fighter_bouts,
    fighter_value,
)
from ringside.operators.columns import derive
from ringside.plans.publish import published_fights
from ringside.sources.tables import read_table
from ringside.workspace import materialize
from tests.helpers import create_input_df
from tests.samples import make_fight, make_edge_case_fights

CUTOFF = date(2022, 1, 1)
EARLIER = f"date < '{CUTOFF}'"
LATER = f"date >= '{CUTOFF}'"


@pytest.fixture(scope="module")
def fights(spark, data_root):
    raw_df = read_table(spark, str(data_root / "sf0.01"), "raw_fights")
    published_df = published_fights(
        raw_df.union(create_input_df(spark, "raw_fights", make_edge_case_fights()))
    )
    return materialize(published_df.filter(HAS_TWO_FIGHTERS), "fights")


def test_predict_winner_beats_baseline_log_loss(fights):
    decided_df = fights.filter(IS_DECIDED)
    base_rate = (
        decided_df.filter(EARLIER).selectExpr("avg(int(win_loss_1 = 'W'))").first()[0]
    )
    predictions = models.predict_winner(fights, CUTOFF).collect()
    labels = (
        decided_df.filter(LATER).selectExpr("fight_link", "win_loss_1 = 'W'").collect()
    )
    assert sorted(row[:2] for row in predictions) == sorted(labels)
    assert all(0 < p < 1 for _, _, p in predictions)
    log_loss = mean(-log(p if won else 1 - p) for _, won, p in predictions)
    assert log_loss <= 0.95 * mean(
        -log(base_rate if won else 1 - base_rate) for _, won, _ in predictions
    )


def test_predict_method_beats_baseline_log_loss(fights):
    labeled_df = derive(fights, ending=FINISH_TYPE_EXPR).filter("ending IS NOT NULL")
    class_counts = Counter(
        row.ending for row in labeled_df.filter(EARLIER).select("ending").collect()
    )
    predictions = models.predict_method(fights, CUTOFF).collect()
    labels = labeled_df.filter(LATER).select("fight_link", "ending").collect()
    assert sorted(row[:2] for row in predictions) == sorted(labels)
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in predictions
    )
    log_loss = mean(-log(row[f"p_{row.ending}"]) for row in predictions)
    assert log_loss <= 0.98 * mean(
        -log(class_counts[row.ending] / class_counts.total()) for row in predictions
    )


def test_impute_control_time_beats_baseline_mae(fights):
    recorded_df = fighter_bouts(fights, clock=fighter_value("ctrl_{}")).filter(
        "contains(clock, ':') AND ctrl_seconds BETWEEN 0 AND fight_seconds"
    )
    train_mean = recorded_df.filter(EARLIER).selectExpr("avg(ctrl_seconds)").first()[0]
    durations_df = fighter_bouts(fights).select(
        "fight_link", "side", "fight_seconds", "date"
    )
    estimates_df = models.impute_control_time(fights, CUTOFF)
    predictions = estimates_df.join(durations_df, ["fight_link", "side"]).collect()
    assert all(0 <= row.estimated_seconds <= row.fight_seconds for row in predictions)
    held_out = [row for row in predictions if row.recorded_seconds is not None]
    assert len(predictions) > len(held_out) >= 500 and all(
        row.date >= CUTOFF for row in held_out
    )
    mae = mean(abs(row.estimated_seconds - row.recorded_seconds) for row in held_out)
    assert mae <= 0.7 * mean(abs(train_mean - row.recorded_seconds) for row in held_out)


def test_fighter_styles_form_compact_clusters(fights):
    rows = models.fighter_styles(fighter_bouts(fights)).collect()
    features = np.array([row[1:4] for row in rows])
    labels = np.array([row.style for row in rows])
    assert set(labels) == {0, 1, 2, 3} and np.allclose(features.sum(axis=1), 1)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * total_sum_of_squares


@pytest.mark.parametrize(
    ("model", "estimate"),
    [
        (models.predict_winner, "probability"),
        (models.predict_method, "p_ko"),
        (models.impute_control_time, "estimated_seconds"),
    ],
)
def test_predictions_have_no_target_leakage(spark, fights, model, estimate):
    names = fights.filter(EARLIER).select("name_1", "name_2").first().asDict()
    outcome = {"ctrl_1": "6:00", "ctrl_2": "0:30"}
    if model is not models.impute_control_time:
        outcome |= {
            "win_loss_1": "L",
            "win_loss_2": "W",
            "method": "Submission",
            "kd_1": "9",
        }
    fight_pair_df = create_input_df(
        spark,
        "raw_fights",
        [make_fight("a", **names), make_fight("b", **names, **outcome)],
    )
    predictions = model(fights.union(published_fights(fight_pair_df)), CUTOFF).collect()
    estimates_a, estimates_b = (
        sorted(row[estimate] for row in predictions if row.fight_link == link)
        for link in "ab"
    )
    assert estimates_a and estimates_a == pytest.approx(estimates_b)


def test_fit_warns_when_max_iterations_is_reached(spark, data_dir):
    bouts_df = fighter_bouts(
        published_fights(read_table(spark, data_dir, "raw_fights"))
    )
    with pytest.warns(RuntimeWarning, match="after 1 iterations"):
        models.fighter_styles(bouts_df, max_iterations=1)

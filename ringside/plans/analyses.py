"""Jobs that analyse the stored fight table, including any merged corrections.

``stored`` is the output directory of the job that publishes or upserts the fights.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringside.analytics import careers, identities, models, quality, ratings, reports
from ringside.analytics.bouts import fighter_bouts
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.versions import changed_rows, latest
from ringside.plans.publish import FightStore, published_fights, read_stored_fights
from ringside.sources.change_log import ChangeLog
from ringside.sources.tables import load_table
from ringside.workspace import save, create_temp_dir

Analysis = Callable[[DataFrame], DataFrame]

_SIDE_KEY = ("fight_link", "side")


def _wrap_bout_analysis(analysis: Analysis) -> Analysis:
    return lambda fights: analysis(fighter_bouts(fights))


ANALYSES: dict[str, Analysis] = {
    "validate_fights": quality.validate_fights,
    "duplicate_bouts": quality.duplicate_bouts,
    "fighter_bouts": fighter_bouts,
    "fighter_records": _wrap_bout_analysis(careers.fighter_records),
    "fighter_striking": _wrap_bout_analysis(careers.fighter_striking),
    "win_streaks": _wrap_bout_analysis(careers.win_streaks),
    "prefight_form": _wrap_bout_analysis(careers.prefight_form),
    "common_opponents": _wrap_bout_analysis(careers.common_opponents),
    "head_to_head": careers.head_to_head,
    "method_trends": reports.method_trends,
    "referee_stats": reports.referee_stats,
    "location_rollup": reports.location_rollup,
    "top_performances": _wrap_bout_analysis(reports.top_performances),
    "fighter_components": ratings.fighter_components,
    "fighter_elo": ratings.fighter_elo,
    "fighter_win_rank": ratings.fighter_win_rank,
    "fighter_name_variants": _wrap_bout_analysis(identities.fighter_name_variants),
    "fighter_styles": _wrap_bout_analysis(models.fighter_styles),
    "predict_winner": partial(models.predict_winner, cutoff=models.HOLDOUT_START_DATE),
    "predict_method": partial(models.predict_method, cutoff=models.HOLDOUT_START_DATE),
    "impute_control_time": partial(
        models.impute_control_time, cutoff=models.HOLDOUT_START_DATE
    ),
}


def run_analysis(
    spark: SparkSession, analysis: str, stored: str, output: str
) -> DataFrame:
    """Run the named analysis on the stored fights and write it to a table of the same name."""
    return save(
        ANALYSES[analysis](read_stored_fights(spark, stored)), f"{output}/{analysis}"
    )


def run_identities(spark: SparkSession, stored: str, output: str) -> DataFrame:
    """Assign a fighter id to each side of the stored fights, preserving ids from earlier runs.

    Each run appends only new, changed or deleted sides to ``fighter_ids``.
    """
    id_log = _fighter_ids_log(spark, output)
    existing = read_identities(spark, output)
    run_number = id_log.next_number()
    fights = read_stored_fights(spark, stored)
    resolved = identities.resolve_fighter_identities(
        fights, existing if run_number else None
    )
    id_log.commit(
        derive(changed_rows(resolved, existing, _SIDE_KEY), run=str(run_number)),
        run_number,
    )
    return read_identities(spark, output)


def read_identities(spark: SparkSession, output: str) -> DataFrame:
    """Read each named side's ``fighter_id`` and ``fighter_name`` as of the last completed run."""
    return (
        _fighter_ids_log(spark, output)
        .read()
        .filter("fighter_id IS NOT NULL")
        .drop("run")
    )


def _fighter_ids_log(spark: SparkSession, output: str) -> ChangeLog:
    schema = "fight_link string, side int, name string, fighter_id string, fighter_name string"
    keep_latest = partial(latest, keys=_SIDE_KEY, order=["run"])
    return ChangeLog(
        spark, f"{output}/fighter_ids", f"{schema}, run int", keep_latest, "fight_link"
    )


def run_correction_impact(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Report how later scrapes change each fighter's record and latest Elo rating.

    Both snapshots of the records and ratings are also written, under ``before`` and ``after``.
    """
    stored = create_temp_dir(spark, "store")

    def snapshot_careers(state: str) -> DataFrame:
        records = run_analysis(spark, "fighter_records", stored, f"{output}/{state}")
        yearly_ratings = run_analysis(spark, "fighter_elo", stored, f"{output}/{state}")
        latest_ratings = aggregate_by(
            yearly_ratings, ["fighter"], rating="max_by(rating, fight_year)"
        )
        return records.join(latest_ratings, "fighter", "left").selectExpr(
            "fighter", f"struct(*) AS {state}"
        )

    store = FightStore(spark, stored)
    store.add(published_fights(load_table(spark, data_dir, "raw_fights")))
    before = snapshot_careers("before")
    store.merge(load_table(spark, data_dir, "fight_updates"))
    joined = before.join(snapshot_careers("after"), "fighter", "full")
    states = ("before", "after")
    impact = joined.selectExpr(
        "fighter",
        *(
            f"coalesce({s}.{n}, 0) AS {n}_{s}"
            for n in ("bouts", "wins", "losses")
            for s in states
        ),
        *(f"{state}.rating AS rating_{state}" for state in states),
    )
    return save(impact, f"{output}/correction_impact")

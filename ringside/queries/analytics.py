"""Data quality checks, career statistics, reports, ratings and models over the published fights."""

from pyspark.sql import DataFrame, SparkSession

from ringside.analytics import (
    bouts,
    careers,
    identities,
    models,
    quality,
    ratings,
    reports,
)
from ringside.plans import analyses, jobs, pages
from ringside.plans.publish import published_fights
from ringside.plans.wrangle import conflicting_fights
from ringside.sources.tables import load_table
from ringside.workspace import create_temp_dir


def validate_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published fights that fail consistency checks, by rule."""
    return jobs.run_validate(spark, data_dir, create_temp_dir(spark, "validate"))


def duplicate_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bouts that are stored under multiple links."""
    return quality.duplicate_bouts(_fights(spark, data_dir))


def fight_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that differ between versions of the same fight."""
    return quality.fight_conflicts(
        conflicting_fights(load_table(spark, data_dir, "raw_fights"))
    )


def fight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every correction in the update feed."""
    return quality.fight_history(load_table(spark, data_dir, "fight_updates"))


def fight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fight's scheduled and actual duration in seconds."""
    durations = bouts.with_durations(_fights(spark, data_dir))
    return durations.select("fight_link", "scheduled_seconds", "fight_seconds")


def fighter_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per fighter and fight."""
    return bouts.fighter_bouts(_fights(spark, data_dir))


def fighter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's career record."""
    return careers.fighter_records(fighter_bouts(spark, data_dir))


def fighter_striking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's career striking, knockdown and control rates."""
    return careers.fighter_striking(fighter_bouts(spark, data_dir))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's longest and current win streaks."""
    return careers.win_streaks(fighter_bouts(spark, data_dir))


def prefight_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's point-in-time totals before each fight."""
    return careers.prefight_form(fighter_bouts(spark, data_dir))


def common_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fighters' prior results against common opponents, for each fight."""
    return careers.common_opponents(fighter_bouts(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of fighters who fought each other more than once."""
    return careers.head_to_head(_fights(spark, data_dir))


def method_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fight results by method and year."""
    return reports.method_trends(_fights(spark, data_dir))


def referee_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referee's workload, finish rate and time to finish."""
    return reports.referee_stats(_fights(spark, data_dir))


def judge_dissent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each judge on the stored fight pages scored against the majority."""
    return reports.judge_dissent(
        pages.scorecards(load_table(spark, data_dir, "fetched_pages"))
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, fights and fighters by location, by country and overall."""
    return reports.location_rollup(_fights(spark, data_dir))


def top_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten striking performances per year."""
    return reports.top_performances(fighter_bouts(spark, data_dir))


def approx_strike_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of significant strikes landed per bout, by method."""
    return reports.approx_strike_quantiles(fighter_bouts(spark, data_dir))


def fighter_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the fighter-opponent graph."""
    return ratings.fighter_components(_fights(spark, data_dir))


def fighter_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fighter's Elo rating by year."""
    return ratings.fighter_elo(_fights(spark, data_dir))


def fighter_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all fighters by the strength of the opponents they beat."""
    return ratings.fighter_win_rank(_fights(spark, data_dir))


def fighter_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of fighter names."""
    return identities.fighter_name_variants(fighter_bouts(spark, data_dir))


def resolve_fighter_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable fighter id to each side of the published and later scraped fights."""
    store_dir = create_temp_dir(spark, "store")
    jobs.run_upsert(spark, data_dir, store_dir)
    return analyses.run_identities(spark, store_dir, store_dir)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fighter's record and rating before and after the updates are merged."""
    return analyses.run_correction_impact(
        spark, data_dir, create_temp_dir(spark, "impact")
    )


def predict_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the first fighter's win probability for the holdout fights."""
    return models.predict_winner(_fights(spark, data_dir), models.HOLDOUT_START_DATE)


def predict_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict knockout, submission and decision probabilities for the holdout fights."""
    return models.predict_method(_fights(spark, data_dir), models.HOLDOUT_START_DATE)


def impute_control_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate control time for bouts where it is missing and for the holdout bouts."""
    return models.impute_control_time(
        _fights(spark, data_dir), models.HOLDOUT_START_DATE
    )


def fighter_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fighters into four styles by where their significant strikes land."""
    return models.fighter_styles(fighter_bouts(spark, data_dir))


def _fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_fights(load_table(spark, data_dir, "raw_fights"))

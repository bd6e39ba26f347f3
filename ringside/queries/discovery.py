"""Unsupervised discovery queries over the crawl data."""

from pyspark.sql import DataFrame, SparkSession

from ringside.plans import discovery
from ringside.workspace import create_temp_dir


def repair_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use learned selectors to recover fight values missed after a layout change."""
    return discovery.run_repair_selectors(
        spark, data_dir, create_temp_dir(spark, "repair")
    )


def url_parameter_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's query parameters, with evidence of whether they affect page content."""
    return discovery.run_parameter_rules(
        spark, data_dir, create_temp_dir(spark, "rules")
    )


def page_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each stored response's template and flag soft errors (errors served as success)."""
    return discovery.run_page_templates(
        spark, data_dir, create_temp_dir(spark, "templates")
    )


def salvage_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned harvest, skipping soft errors and recovering missed values."""
    return discovery.run_salvage_fights(
        spark, data_dir, create_temp_dir(spark, "harvest")
    )


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal keys and functional dependencies that hold for 98% of cleaned fights."""
    return discovery.run_column_dependencies(
        spark, data_dir, create_temp_dir(spark, "dependencies")
    )


def match_scrapes_to_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each later scrape to a published bout without using its URL."""
    matches = discovery.run_match_scrapes(
        spark, data_dir, create_temp_dir(spark, "matches")
    )
    return matches.select("update_id", "own_link", "matched_link")


def match_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each column of the archived CSV files to a known column based on its values."""
    return discovery.run_match_columns(
        spark, data_dir, create_temp_dir(spark, "matches")
    )


def wrangle_matched_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned fights from the archived CSV files, including values in renamed columns."""
    return discovery.run_wrangle_matched_files(
        spark, data_dir, create_temp_dir(spark, "wrangle")
    )

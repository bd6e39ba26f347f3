"""Queries that run the streaming jobs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ringside.plans import discovery
from ringside.streaming import jobs
from ringside.workspace import create_temp_dir


def stream_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the harvested fights from the fetch stream."""
    return jobs.run_harvest(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_fight_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a log of every complete fight page in the fetch stream."""
    return jobs.run_scrape_log(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_repaired_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fight page log, with missed values recovered by previously learned selectors."""
    repair_dir = create_temp_dir(spark, "repair")
    discovery.run_repair_selectors(spark, data_dir, repair_dir)
    return jobs.run_repaired_log(
        spark, data_dir, repair_dir, create_temp_dir(spark, "stream")
    )


def stream_seen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated request queue of new URLs from the link stream."""
    return jobs.run_request_queue(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the crawl state of every linked URL from the link and fetch streams."""
    return jobs.run_frontier(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, redirected and failed fetches per host and hour."""
    return jobs.run_fetch_health(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_fetch_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours until the next request, for each URL and hour in which it was linked."""
    return jobs.run_fetch_delays(spark, data_dir, create_temp_dir(spark, "stream"))


def stream_fighter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain fighter records from the scrape stream, retracting results that get corrected."""
    return jobs.run_fighter_records(spark, data_dir, create_temp_dir(spark, "stream"))

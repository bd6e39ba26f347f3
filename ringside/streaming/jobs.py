"""Path-based entry points for the streaming jobs.

Each job processes the data added since its last run with the same output directory, and returns
its output table.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ringside.sources.csv_records import stream_lines
from ringside.sources.tables import read_table, stream_table
from ringside.streaming import crawl, delays, fights, pages
from ringside.streaming.runtime import await_all


class Pace(NamedTuple):
    """Trigger settings. If ``every`` is set to an interval, the job runs until it is stopped.

    ``files_per_batch`` splits a backlog into batches, so only one is replayed after a failure.
    """

    every: str | None = None
    files_per_batch: int | None = None


def run_harvest(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Keep the harvested fights up to date as pages arrive."""
    crawl_starts = read_table(spark, data_dir, "crawl_starts")
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    pages.start_harvest(crawl_starts, fetches, output, pace.every).awaitTermination()
    return pages.read_harvest(spark, output)


def run_scrape_log(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Extract fields from incoming fight pages and append them to the scrape log."""
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    pages.start_scrape_log(fetches, output, pace.every).awaitTermination()
    return pages.read_scrape_log(spark, output)


def run_repaired_log(
    spark: SparkSession, data_dir: str, stored: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Log incoming fight pages, falling back to stored selectors if the page layout changes."""
    selectors = spark.read.parquet(f"{stored}/learned_selectors")
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    pages.start_repaired_log(fetches, selectors, output, pace.every).awaitTermination()
    return pages.read_repaired_log(spark, output)


def run_request_queue(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Enqueue each newly linked URL exactly once."""
    links = stream_table(spark, data_dir, "found_links", pace.files_per_batch)
    # Read all earlier fetches in one batch: they must be known before the first link is checked.
    fetches = stream_table(spark, data_dir, "fetched_pages")
    crawl.start_request_queue(links, fetches, output, pace.every).awaitTermination()
    return crawl.read_request_queue(spark, output)


def run_frontier(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Track the crawl state of every linked URL: pending, failed or fetched."""
    links = stream_table(spark, data_dir, "found_links", pace.files_per_batch)
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    crawl.start_frontier(links, fetches, output, pace.every).awaitTermination()
    return crawl.read_frontier(spark, output)


def run_fetch_health(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Count usable, redirected and failed fetches per host and hour."""
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    crawl.start_fetch_health(fetches, output, pace.every).awaitTermination()
    return crawl.read_fetch_health(spark, output)


def run_fetch_delays(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Measure the hours between discovering a link and the next request for its URL."""
    links = stream_table(spark, data_dir, "found_links", pace.files_per_batch)
    fetches = stream_table(spark, data_dir, "fetched_pages", pace.files_per_batch)
    delays.start_fetch_delays(
        links, fetches, output, every=pace.every
    ).awaitTermination()
    return delays.read_fetch_delays(spark, output)


def run_file_cleaner(
    spark: SparkSession, folder: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Clean scraper CSV files as they land in ``folder``."""
    lines = stream_lines(spark, folder, pace.files_per_batch)
    ingestion_query = fights.start_file_ingestion(lines, output, pace.every)
    if not pace.every:
        ingestion_query.awaitTermination()
    await_all(ingestion_query, fights.start_file_cleaner(spark, output, pace.every))
    return fights.read_cleaned_rows(spark, output)


def run_fighter_records(
    spark: SparkSession, data_dir: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Keep fighter records up to date from the stream of scraped fight updates."""
    updates = stream_table(spark, data_dir, "fight_updates", pace.files_per_batch)
    fights.start_fighter_records(updates, output, pace.every).awaitTermination()
    return fights.read_fighter_records(spark, output)

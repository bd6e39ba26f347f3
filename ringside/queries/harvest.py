"""Queries that run and audit the harvest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringside.plans import harvest, jobs
from ringside.schemas import DERIVED_COLUMNS
from ringside.sources.csv_tables import read_csv, write_csv
from ringside.workspace import save, create_temp_dir


def harvest_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse listing, event and fight pages, and save 21 string fields per fight."""
    return jobs.run_harvest(spark, data_dir, create_temp_dir(spark, "harvest"))


def harvest_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw event links from the requested listing pages."""
    links = harvest.event_links(*jobs.load_crawl_tables(spark, data_dir))
    write_csv(links, f"{create_temp_dir(spark, 'harvest')}/event_links")
    return links


def harvest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages the harvest reached but rejected, with their missing fields."""
    rejects = harvest.harvest(*jobs.load_crawl_tables(spark, data_dir)).rejects()
    return save(rejects, f"{create_temp_dir(spark, 'harvest')}/rejects")


def pages_to_clean_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned fight table from stored pages in a single job."""
    return jobs.run_pages_to_clean_fights(
        spark, data_dir, create_temp_dir(spark, "harvest")
    )


def replay_live_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned fights a crawl reaches, following redirects and percent-encoded URLs."""
    return jobs.run_replay_crawl(spark, data_dir, create_temp_dir(spark, "harvest"))


def pages_to_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scrape per fight fetch, with the event's date and location as of that fetch."""
    return jobs.run_update_feed(spark, data_dir, create_temp_dir(spark, "feed"))


def harvest_then_wrangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the harvest's CSV output with the columns derived by a separate cleaning run."""
    raw_dir = create_temp_dir(spark, "raw")
    processed_dir = create_temp_dir(spark, "processed")
    jobs.run_harvest(spark, data_dir, raw_dir, all_values=True)
    derived = jobs.run_wrangle_harvest(spark, raw_dir, processed_dir).select(
        "fight_link", *DERIVED_COLUMNS
    )
    return read_csv(spark, f"{raw_dir}/fight_details").join(derived, "fight_link")


def harvest_fighters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fighters keyed by profile URL, with a count of the listed fights that are missing."""
    return jobs.run_harvest_fighters(spark, data_dir, create_temp_dir(spark, "harvest"))


def incremental_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest fights only from events that earlier crawls have not saved."""
    return jobs.run_incremental_harvest(
        spark, data_dir, create_temp_dir(spark, "harvest")
    )


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links, requests, and missing, rejected and accepted pages at each crawl level."""
    return harvest.harvest(*jobs.load_crawl_tables(spark, data_dir)).funnel()


def unreached_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored fights missing from the harvest, with the reason for each."""
    return harvest.unreached_fights(*jobs.load_crawl_tables(spark, data_dir))


def harvest_changes(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Return the fights added, removed or changed compared with the harvest at ``as_of``."""
    return harvest.harvest_changes(*jobs.load_crawl_tables(spark, data_dir), as_of)

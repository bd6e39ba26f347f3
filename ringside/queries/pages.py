"""Queries for page snapshots and selector-based extraction."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ringside.operators import extraction, fetches
from ringside.plans import jobs, pages
from ringside.sources import snapshots
from ringside.sources.tables import load_table, read_table
from ringside.workspace import create_temp_dir

ARTICLE_FIELDS = {
    "title": "title",
    "heading": "article > h1",
    "paragraph": "article > p",
    "menu": "nav li:nth-child(2) a",
    "ad": "div.ad",
}


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the fetch log through each snapshot format and hash each response body."""
    fetch_log = read_table(spark, data_dir, "fetched_pages")
    snapshot_dir = create_temp_dir(spark, "snapshot")

    def round_trip(fmt: str) -> DataFrame:
        snapshots.write_pages(fetch_log, f"{snapshot_dir}/{fmt}", fmt)
        return snapshots.scan_pages(spark, f"{snapshot_dir}/{fmt}", fmt).selectExpr(
            f"'{fmt}' AS format", "* EXCEPT (html)", "sha2(html, 256) AS html_sha256"
        )

    return reduce(DataFrame.union, map(round_trip, snapshots.SNAPSHOT_FORMATS))


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches eligible for extraction, with the length of each body."""
    usable = fetches.usable_pages(read_table(spark, data_dir, "fetched_pages"))
    return usable.selectExpr(
        "fetch_id", "url", "status", "bigint(length(html)) AS n_chars"
    )


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable fetch for each URL."""
    return jobs.run_snapshot(spark, data_dir, create_temp_dir(spark, "snapshot")).drop(
        "html"
    )


def page_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of distinct versions of each page."""
    return fetches.page_versions(read_table(spark, data_dir, "fetched_pages"))


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change rate of each page fetched more than once."""
    return fetches.page_change_rates(read_table(spark, data_dir, "fetched_pages"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation links from generic web pages, in both raw and absolute form."""
    return extraction.extract_links(
        load_table(spark, data_dir, "pages"), "nav > ul > li > a"
    )


def extract_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, heading, paragraphs, second menu entry and ads from generic web pages."""
    articles = load_table(spark, data_dir, "pages").drop("url")
    return extraction.extract_texts(articles, ARTICLE_FIELDS)


def extract_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fight's significant strikes per round."""
    return pages.round_strikes(_load_fetches(spark, data_dir))


def flat_map_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the judges' scorecards from the fight pages."""
    return pages.scorecards(_load_fetches(spark, data_dir))


def event_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and location from every stored event page."""
    return pages.event_headers(_load_fetches(spark, data_dir))


def fight_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's links to fights that had a winner."""
    return pages.fight_links(_load_fetches(spark, data_dir))


def skipped_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draws and no contests, which the harvest skips."""
    return pages.skipped_fights(_load_fetches(spark, data_dir))


def fight_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both fighters' names, nicknames and outcomes from every stored fight page."""
    return pages.fight_participants(_load_fetches(spark, data_dir))


def fight_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the result of each stored fight."""
    return pages.fight_results(_load_fetches(spark, data_dir))


def fight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both fighters' knockdowns and strikes from every stored fight page."""
    return pages.fight_totals(_load_fetches(spark, data_dir))


def split_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored fight pages missing a required field, whether or not a harvest reaches them."""
    return pages.incomplete_fights(_load_fetches(spark, data_dir))


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often extraction failed for each fight field, by day."""
    return pages.selector_drift(_load_fetches(spark, data_dir))


def _load_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "fetched_pages")

"""Queries over URLs, links and the crawl frontier."""

from pyspark.sql import DataFrame, SparkSession

from ringside.operators import fetches, links, sketches
from ringside.plans import crawl, jobs, pages
from ringside.sources.tables import load_table, read_table
from ringside.workspace import materialize, create_temp_dir


def seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each crawl start into its listing page URLs."""
    return links.seed_urls(read_table(spark, data_dir, "crawl_starts"))


def url_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the canonical key of every distinct fetched or linked URL."""
    hrefs = read_table(spark, data_dir, "found_links").select("href")
    raw_urls = _read_fetches(spark, data_dir).select("url").union(hrefs)
    return links.with_url_key(raw_urls.filter("url IS NOT NULL").distinct())


def resolve_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each discovered link to an absolute URL against its parent page."""
    return links.resolve_links(load_table(spark, data_dir, "found_links")).select(
        "link_id", "url"
    )


def dedup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate links to one request per URL, keeping one parent's context."""
    return links.dedup_links(_load_requests(spark, data_dir))


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each link to the title of its stored target page."""
    requests = _load_requests(spark, data_dir).select(
        "link_id", "parent_url", "pos", "url_key"
    )
    titles = pages.page_titles(load_table(spark, data_dir, "fetched_pages"))
    joined = links.join_target_pages(materialize(requests, "requests"), titles)
    return joined.select(*requests.columns, "fetch_id", "title").distinct()


def unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that have been linked but never requested."""
    return jobs.run_fetch_list(spark, data_dir, create_temp_dir(spark, "frontier"))


def link_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time between each link's discovery and its target's previous and next fetch."""
    return jobs.run_link_freshness(spark, data_dir, create_temp_dir(spark, "freshness"))


def approx_unseen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unfetched URLs using a Bloom filter of fetched ones. False positives may drop a few."""
    frontier_dir = create_temp_dir(spark, "frontier")
    jobs.run_fetch_summary(spark, data_dir, frontier_dir)
    return jobs.run_screen_links(spark, data_dir, frontier_dir, frontier_dir)


def plan_next_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered queue per host of listings, retries and missing pages for the next crawl."""
    return jobs.run_next_crawl(spark, data_dir, create_temp_dir(spark, "frontier"))


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested URLs that never produced a usable page."""
    return fetches.failed_requests(_read_fetches(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored redirect chain to its final URL."""
    return fetches.resolve_redirects(_read_fetches(spark, data_dir))


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL reachable from the seed pages, with its crawl depth."""
    return crawl.crawl_depths(*jobs.load_crawl_tables(spark, data_dir))


def approx_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct URLs discovered per host."""
    return links.approx_distinct_links(_load_requests(spark, data_dir))


def frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every URL with at least 0.5% of all links, and possibly some with at least 0.4%."""
    return sketches.frequent_values(
        _load_requests(spark, data_dir), "url_key", min_share=0.0045
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetched_pages")


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.link_requests(load_table(spark, data_dir, "found_links"))

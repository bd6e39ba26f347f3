"""Link table operations: join on the URL key to follow links, and anti-join to skip seen ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import pushdown_barrier
from ringside.functions.urls import key_host, resolve_url, url_key
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.sketches import distinct_sketch
from ringside.operators.skew import salted_join

_PAGES_PER_BLOCK = 10_000


def seed_urls(seeds: DataFrame) -> DataFrame:
    """Expand each crawl seed into its listing URLs: ``start_id``, ``page`` and ``url``.

    ``{p}`` in ``url_template`` is replaced by the page number, from 1 to ``n_pages`` (1 if null).
    Page ranges are split into blocks first, so a very large range is expanded across many tasks.
    """
    normalized = derive(seeds, n_pages="bigint(coalesce(n_pages, 1))")
    blocks = derive(
        normalized.filter("url_template IS NOT NULL AND n_pages > 0"),
        first_page=f"explode(sequence(1L, n_pages, {_PAGES_PER_BLOCK}L))",
    ).repartition(seeds.sparkSession.sparkContext.defaultParallelism)
    last_page = f"least(first_page + {_PAGES_PER_BLOCK - 1}, n_pages)"
    return derive(
        blocks, page=f"explode(sequence(first_page, {last_page}))"
    ).selectExpr(
        "start_id",
        "int(page) AS page",
        "replace(url_template, '{p}', string(page)) AS url",
    )


def with_url_key(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``url_key``, which is null where ``url_col`` is not a valid web URL."""
    return derive(df, url_key=pushdown_barrier(url_key(url_col)))


def filter_valid_urls(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``url_key`` and drop the rows where it is null."""
    return with_url_key(df, url_col).filter("url_key IS NOT NULL")


def resolve_links(links: DataFrame, base_col: str = "parent_url") -> DataFrame:
    """Add an absolute ``url`` by resolving each ``href`` against ``base_col``."""
    return derive(links, url=pushdown_barrier(resolve_url(base_col, "href")))


def link_requests(links: DataFrame) -> DataFrame:
    """Return the crawlable links, with their ``url`` and ``url_key``."""
    return filter_valid_urls(resolve_links(links))


def explode_links(parents: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    """Explode each parent's ``hrefs`` into one row per link, resolved against its ``base_url``.

    The result has the parent's ``context_cols``, ``pos``, ``href``, ``url`` and ``url_key``.
    """
    links = parents.selectExpr(
        *context_cols, "base_url", "posexplode(hrefs) AS (pos, href)"
    )
    return with_url_key(resolve_links(links, "base_url")).drop("base_url")


def dedup_links(requests: DataFrame) -> DataFrame:
    """Deduplicate ``link_requests`` by URL key, counting each key's distinct links in ``n_links``.

    Keeps the first row ordered by parent URL (nulls last), position and link ID.
    """
    return aggregate_by(
        requests,
        ["url_key"],
        kept="min(struct(parent_url IS NULL, parent_url, pos, link_id, url))",
        n_links="count(DISTINCT link_id)",
    ).select(
        "url_key", "kept.url", "kept.link_id", "kept.parent_url", "kept.pos", "n_links"
    )


def join_target_pages(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each link, with all its columns, to ``pages``, which has one row per ``url_key``."""
    return salted_join(requests, pages, "url_key")


def unseen_links(requests: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the linked URL keys not in ``seen``, with ``n_links`` and ``first_found_at``."""
    linked_keys = aggregate_by(
        requests,
        ["url_key"],
        n_links="count(DISTINCT link_id)",
        first_found_at="min(found_at)",
    )
    return linked_keys.join(seen, "url_key", "left_anti")


def approx_distinct_links(requests: DataFrame) -> DataFrame:
    """Count links per host and day, and estimate the daily and cumulative distinct URL keys.

    The cumulative estimate merges one HyperLogLog sketch per day, so the keys are never shuffled.
    """
    daily_stats = aggregate_by(
        derive(requests, host=key_host("url_key"), day="date(found_at)"),
        ["host", "day"],
        n_rows="count(*)",
        sketch=distinct_sketch("url_key"),
    )
    cumulative_sketch = "hll_union_agg(sketch) OVER (PARTITION BY host ORDER BY day)"
    return derive(
        daily_stats,
        n_keys="hll_sketch_estimate(sketch)",
        n_keys_so_far=f"hll_sketch_estimate({cumulative_sketch})",
    ).drop("sketch")

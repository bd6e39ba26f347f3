"""Harvest fights by traversing stored pages from listings to events to fights.

Each page is parsed into a small digest during the scan, and the traversal joins those digests.
The inbound link determines whether a page is treated as a listing, an event or a fight, so every
digest holds the fields for all three.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from ringside.functions.sql import let, literals, names_where
from ringside.functions.text import strip
from ringside.functions.urls import resolve_url, url_key, strip_fragment
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import (
    BASE_FIELD,
    TextField,
    missing_fields_expr,
    with_reject_reason,
    extract_fields,
    is_complete,
    resolve_base_url,
)
from ringside.operators.fetches import FETCH_ORDER, latest_fetch, usable_fetches
from ringside.operators.links import seed_urls, with_url_key
from ringside.operators.versions import latest
from ringside.plans import layout
from ringside.schemas import HARVESTED_COLUMNS
from ringside.sources.change_log import ChangeLog
from ringside.sources.tables import repartition_small_scan
from ringside.workspace import materialize

LEVELS = ("listing", "event", "fight")
LISTING, EVENT, FIGHT = range(len(LEVELS))
_LEVEL_NAME = f"array({literals(LEVELS)})[level]"

# Maximum number of requests to broadcast (as 8-byte hashes) to filter pages before parsing.
MAX_BROADCAST_REQUESTS = 5_000_000

# Takes requests with a ``url_key`` and returns the latest digests for at least those keys.
DigestLookup = Callable[[DataFrame], DataFrame]


def digest_pages(
    pages: DataFrame, fields: Mapping[str, TextField] = layout.FIGHT_VALUES
) -> DataFrame:
    """Parse each ``usable_fetches`` row into a digest of links, event header and fight fields."""
    all_fields = {
        **BASE_FIELD,
        "event_hrefs": layout.EVENT_LINKS,
        "fight_hrefs": layout.WON_FIGHT_LINKS,
        **layout.EVENT_HEADER,
        **fields,
    }
    target_key_expr = let("_url", resolve_url("base_url", "href"), url_key("_url"))
    return derive(
        resolve_base_url(extract_fields(pages, all_fields)),
        event_keys=f"transform(event_hrefs, href -> {target_key_expr})",
        fight_keys=f"transform(fight_hrefs, href -> {target_key_expr})",
    ).drop("base_url", "fight_hrefs")


def parse_all(fetches: DataFrame, fields: Mapping[str, TextField]) -> DigestLookup:
    """Parse every page in one pass. This is cheapest when the traversal reaches most pages."""
    digests = materialize(
        latest_fetch(digest_pages(usable_fetches(fetches), fields)), "digests"
    )
    return lambda requests: digests


def parse_requested(fetches: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest digests, without fight fields, for at least the requested URL keys.

    Other pages are filtered out before parsing, unless there are too many requests to broadcast.
    """
    pages = usable_fetches(fetches)
    if requests.count() <= MAX_BROADCAST_REQUESTS:
        hashes = requests.selectExpr("xxhash64(url_key) AS _hash").hint("broadcast")
        pages = derive(pages, _hash="xxhash64(url_key)").join(
            hashes, "_hash", "left_semi"
        )
    return latest_fetch(digest_pages(pages.drop("_hash"), {}))


def parse_new_files(fetches: DataFrame, state_dir: str) -> DigestLookup:
    """Parse only new or modified fetch log files, persisting the digests in ``state_dir``.

    ``fetches`` must be a direct scan of the fetch log. Files are marked as parsed after their
    digests are committed, and reparsed pages are deduplicated, so an interrupted run can be retried.
    """
    spark = fetches.sparkSession
    mtime_col = "_metadata.file_modification_time"
    files = fetches.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        f"unix_micros({mtime_col}) AS changed_at",
    )
    file_log = ChangeLog(spark, f"{state_dir}/parsed_files", files.schema)
    new_files = materialize(files.distinct().subtract(file_log.read()), "files")
    (since,) = new_files.selectExpr("min(changed_at)").first()

    # Filtering on file metadata lets Spark prune files without opening them.
    recent = repartition_small_scan(
        fetches.filter(f"{mtime_col} >= timestamp_micros({since or 0})")
    )
    new_digests = digest_pages(usable_fetches(recent))
    store = ChangeLog(spark, f"{state_dir}/digests", new_digests.schema, latest_fetch)
    if since is not None:
        store.commit(new_digests)
        file_log.commit(new_files)
    # Digests from multiple runs must be merged, so materialize the result once for all lookups.
    digests = (
        materialize(store.read(), "digests")
        if store.next_number() > 1
        else store.read()
    )
    return lambda requests: digests


def listing_requests(crawl_starts: DataFrame) -> DataFrame:
    """Return the ``url_key`` of every seed URL, including duplicates and nulls.

    Materialized because Spark would otherwise estimate its size from the input and broadcast it.
    """
    return materialize(with_url_key(seed_urls(crawl_starts)).select("url_key"), "seeds")


@dataclass(frozen=True)
class Harvest:
    """The result of a traversal. All outputs derive from ``visits``, which has one row per request.

    The ``absent`` column lists a page's missing required fields, and is null if no page was found.
    """

    seeds: DataFrame
    visits: DataFrame
    values: Mapping[str, TextField]

    def stored(self) -> "Harvest":
        """Return a copy with ``visits`` materialized so that multiple outputs can reuse it."""
        return replace(self, visits=materialize(self.visits, "visits"))

    def accepted(self, level: int) -> DataFrame:
        """Return the visits at ``level`` that found a complete page."""
        return self.visits.filter(f"level = {level} AND size(absent) = 0")

    def event_links(self) -> DataFrame:
        """Return the raw event links from the requested listings, including duplicates."""
        return self.accepted(LISTING).selectExpr("explode(event_hrefs) AS event_link")

    def keyed_fights(self) -> DataFrame:
        """Return ``fights`` with each page's ``url_key`` as the first column."""
        link = f"{strip(strip_fragment('url'))} AS fight_link"
        return self.accepted(FIGHT).selectExpr(
            "url_key", link, "date", "location", *self.values
        )

    def fights(self) -> DataFrame:
        """Return one row of strings per complete fight page, with its event's date and location."""
        return self.keyed_fights().drop("url_key")

    def rejects(self) -> DataFrame:
        """Return the visited pages that are missing a required field, with the reject reason."""
        incomplete = self.visits.filter("size(absent) > 0")
        return with_reject_reason(
            incomplete.selectExpr(
                "url_key", f"{_LEVEL_NAME} AS level", "fetch_id", "absent"
            )
        )

    def funnel(self) -> DataFrame:
        """Return per-level counts of inbound links and of requests by outcome."""
        all_levels = self.visits.sparkSession.range(len(LEVELS), numPartitions=1)
        metrics = _union_by_name(
            all_levels.selectExpr("int(id) AS level", "0L AS offered"),
            self.seeds.selectExpr(f"{LISTING} AS level", "1L AS offered"),
            self.accepted(LISTING).selectExpr(
                f"{EVENT} AS level", "n_links AS offered"
            ),
            self.accepted(EVENT).selectExpr(f"{FIGHT} AS level", "n_links AS offered"),
            self.visits.selectExpr(
                "level", "nvl2(absent, size(absent), -1) AS n_absent"
            ),
        )
        counts = aggregate_by(
            metrics,
            ["level"],
            n_links="sum(offered)",
            n_requests="count(n_absent)",
            n_missing="count_if(n_absent < 0)",
            n_rejected="count_if(n_absent > 0)",
            n_accepted="count_if(n_absent = 0)",
        )
        return derive(counts, level=_LEVEL_NAME)


def walk(
    seeds: DataFrame,
    lookup: DigestLookup,
    fields: Mapping[str, TextField] = layout.FIGHT_VALUES,
    skip_events: DataFrame | None = None,
    reroute: Callable[[DataFrame], DataFrame] = lambda requests: requests,
) -> Harvest:
    """Traverse links from ``listing_requests``, ignoring links on the events in ``skip_events``.

    ``reroute`` receives the requests for each ``level`` and may rewrite their ``url_key``.
    """
    listing_reqs = reroute(derive(seeds, level=str(LISTING)))
    listings = lookup(listing_reqs).join(
        listing_reqs.select("url_key").distinct(), "url_key"
    )
    event_reqs = reroute(
        listings.selectExpr("explode(event_keys) AS url_key", f"{EVENT} AS level")
    )

    upstream_reqs = aggregate_by(
        listing_reqs.union(event_reqs), ["url_key"], level="min(level)"
    )
    event_keys = upstream_reqs.filter(f"level = {EVENT}")
    if skip_events is not None:
        event_keys = event_keys.join(skip_events, "url_key", "left_anti")
    events = (
        lookup(event_keys)
        .filter(is_complete(layout.EVENT_HEADER))
        .join(event_keys, "url_key")
    )
    fight_reqs = events.selectExpr(
        "explode(fight_keys) AS url_key",
        f"{FIGHT} AS level",
        "struct(url_key, date, location) AS event",
    )

    # Deduplicate requests by key, keeping the earliest level and the event with the smallest key.
    links = _union_by_name(upstream_reqs, reroute(fight_reqs)).filter(
        "url_key IS NOT NULL"
    )
    requests = aggregate_by(links, ["url_key"], level="min(level)", event="min(event)")
    visits = requests.join(lookup(requests), "url_key", "left").selectExpr(
        "url_key",
        "level",
        "event.date",
        "event.location",
        "url",
        "fetch_id",
        f"""CASE WHEN fetch_id IS NULL THEN NULL
            WHEN level = {EVENT} THEN {missing_fields_expr(layout.EVENT_HEADER)}
            WHEN level = {FIGHT} THEN {missing_fields_expr(fields)}
            ELSE array() END AS absent""",
        f"IF(level = {LISTING}, event_hrefs, NULL) AS event_hrefs",
        f"bigint(size(IF(level = {LISTING}, event_keys, fight_keys))) AS n_links",
        *fields,
    )
    return Harvest(seeds, visits, fields)


def harvest(
    crawl_starts: DataFrame,
    fetches: DataFrame,
    fields: Mapping[str, TextField] = layout.FIGHT_VALUES,
) -> Harvest:
    """Traverse the latest pages in the fetch log, starting from the seed URLs."""
    return walk(listing_requests(crawl_starts), parse_all(fetches, fields), fields)


def event_links(crawl_starts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the same result as ``Harvest.event_links``, parsing only the listing pages."""
    seeds = listing_requests(crawl_starts)
    listings = parse_requested(fetches, seeds).join(seeds.distinct(), "url_key")
    return materialize(
        listings.selectExpr("explode(event_hrefs) AS event_link"), "links"
    )


def unreached_fights(crawl_starts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the stored, complete fight pages that a harvest does not reach.

    ``cause`` is ``not_linked`` if no page has a win link to the fight, ``event_incomplete`` if all
    linking pages are missing their date or location, and ``event_not_listed`` otherwise.
    """
    seeds = listing_requests(crawl_starts)
    lookup = parse_all(fetches, layout.FIGHT_VALUES)
    digests = lookup(seeds)
    requested = walk(seeds, lookup).visits
    unreached = digests.filter(is_complete(layout.FIGHT_VALUES)).join(
        requested, "url_key", "anti"
    )
    links = digests.selectExpr("explode(fight_keys) AS url_key", *layout.EVENT_HEADER)
    linked = aggregate_by(
        links, ["url_key"], soundly=f"bool_or({is_complete(layout.EVENT_HEADER)})"
    )
    cause_expr = """CASE soundly
        WHEN true THEN 'event_not_listed'
        WHEN false THEN 'event_incomplete'
        ELSE 'not_linked' END AS cause"""
    return unreached.join(linked, "url_key", "left").selectExpr(
        "url_key", "fetch_id", cause_expr
    )


def harvest_changes(
    crawl_starts: DataFrame, fetches: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the fights added, removed or changed since a harvest of fetches before ``as_of``.

    Both snapshots are computed from a single pass over the pages.
    """
    snapshots = (
        f"IF(fetched_at < TIMESTAMP_NTZ '{as_of}', array('old', 'new'), array('new'))"
    )
    digests = derive(
        digest_pages(usable_fetches(fetches)), harvest=f"explode({snapshots})"
    )
    digests = latest(digests, ["harvest", "url_key"], FETCH_ORDER)
    digests = materialize(digests, "digests", partition_by="harvest")
    seeds = listing_requests(crawl_starts)
    value_cols = HARVESTED_COLUMNS[1:]

    def build_snapshot(name: str) -> DataFrame:
        pages = digests.filter(f"harvest = '{name}'")
        df = walk(seeds, lambda requests: pages).keyed_fights()
        return df.selectExpr(
            "url_key AS fight_key", f"struct({', '.join(value_cols)}) AS {name}"
        )

    changed_cols = names_where(
        (name, f"NOT old.{name} <=> new.{name}") for name in value_cols
    )
    joined = build_snapshot("old").join(build_snapshot("new"), "fight_key", "full")
    return joined.filter("NOT old <=> new").selectExpr(
        "fight_key",
        "nvl2(old, nvl2(new, 'changed', 'removed'), 'added') AS change",
        f"IF(change = 'changed', array_join({changed_cols}, ','), NULL) AS changed_columns",
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

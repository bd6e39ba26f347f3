"""Streaming queries that extract fights from pages as they are fetched."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringside.functions.urls import key_host
from ringside.operators.columns import derive
from ringside.operators.extraction import (
    missing_fields_expr,
    with_reject_reason,
    extract_fields,
)
from ringside.operators.fetches import FETCH_ORDER, latest_fetch, usable_fetches
from ringside.operators.induction import extract_with_repairs
from ringside.operators.versions import changed_rows, drop_duplicate_rows, latest
from ringside.plans import layout
from ringside.plans.harvest import digest_pages, listing_requests, walk
from ringside.plans.pages import fetches_of_kind
from ringside.schemas import HARVESTED_COLUMNS, text_schema
from ringside.sources.change_log import ChangeLog
from ringside.streaming.runtime import append_to_table, start_foreach_batch
from ringside.workspace import materialize

_SCRAPE_ID_COLUMNS = ("fetch_id", "fetched_at", "url_key")
_LINK_SCHEMA = "url_key string, parent string"
_url_keyed_log = partial(ChangeLog, key="url_key", zone=key_host("url_key"))


def start_scrape_log(
    fetches: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Log the fields extracted from each fight page fetch, marking incomplete pages as rejected."""
    extracted = extract_fields(fetches_of_kind(fetches, "fight"), layout.FIGHT_VALUES)
    return _write_scrapes(
        extracted.select(*_SCRAPE_ID_COLUMNS, *layout.FIGHT_VALUES),
        output,
        trigger_interval,
    )


def start_repaired_log(
    fetches: DataFrame,
    selectors: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_scrape_log``, but learned selectors recover fields missed after a layout change.

    ``repaired`` lists the recovered fields, or is null. Selectors are loaded at startup, so a
    restart picks up newer ones; rows already logged are not reprocessed.
    """
    extracted = extract_with_repairs(
        fetches_of_kind(fetches, "fight"), layout.FIGHT_VALUES, selectors
    )
    extracted = derive(extracted, repaired="nullif(array_join(repaired, ','), '')")
    return _write_scrapes(
        extracted.select(*_SCRAPE_ID_COLUMNS, *layout.FIGHT_VALUES, "repaired"),
        output,
        trigger_interval,
    )


def _write_scrapes(
    scrapes: DataFrame, output: str, trigger_interval: str | None
) -> StreamingQuery:
    validated = derive(
        scrapes.dropDuplicates(["fetch_id"]),
        absent=missing_fields_expr(layout.FIGHT_VALUES),
    )
    validated = derive(
        validated, outcome="IF(size(absent) = 0, 'accepted', 'rejected')"
    )
    return append_to_table(
        validated, output, "scrapes", trigger_interval, partition_by="outcome"
    )


def read_scrape_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per fetch of a complete fight page."""
    return _read_scrapes(spark, output, "accepted").select(
        *_SCRAPE_ID_COLUMNS, *layout.FIGHT_VALUES
    )


def read_repaired_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per fetch of a complete fight page, including any with ``repaired`` fields."""
    return _read_scrapes(spark, output, "accepted").select(
        *_SCRAPE_ID_COLUMNS, *layout.FIGHT_VALUES, "repaired"
    )


def read_scrape_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per fetch of an incomplete fight page, with the reject reason."""
    return with_reject_reason(
        _read_scrapes(spark, output, "rejected").select(*_SCRAPE_ID_COLUMNS, "absent")
    )


def _read_scrapes(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    string_fields = text_schema(
        ("url_key", *layout.FIGHT_VALUES, "repaired", "outcome")
    )
    schema = f"fetch_id bigint, fetched_at timestamp_ntz, absent array<string>, {string_fields}"
    return (
        spark.read.schema(schema)
        .parquet(f"{output}/scrapes")
        .filter(f"outcome = '{outcome}'")
    )


def start_harvest(
    crawl_starts: DataFrame,
    fetches: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the harvested fights from pages that may arrive out of order.

    Each page is parsed once, on arrival, and its digest and links are stored by host and key. Each
    batch looks up the fights that are or were reachable from the changed pages, plus all ancestor
    pages of those fights, so no data is read for other hosts. It traverses only that subgraph, and
    writes only changed or deleted fights. ``crawl_starts`` is a static table and must not change
    for an existing output directory.
    """
    digests = digest_pages(usable_fetches(fetches))
    spark = crawl_starts.sparkSession
    seeds = listing_requests(crawl_starts)
    digest_log = _url_keyed_log(
        spark, f"{output}/digests", digests.schema, latest_fetch
    )
    link_log = _url_keyed_log(
        spark, f"{output}/links", _LINK_SCHEMA, drop_duplicate_rows
    )
    fight_log = _get_fights_changelog(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = digest_log.commit(batch_df, batch_id)
        if batch_id == 0:
            link_log.commit(_extract_links(incoming), batch_id)
            current_fights = walk(seeds, lambda requests: incoming).keyed_fights()
            fight_log.commit(derive(current_fights, batch="0L"), batch_id)
            return
        changed = _get_changed_versions(
            digest_log.look_up(incoming, before=batch_id), incoming
        )
        if changed.isEmpty():
            return
        link_log.commit(_extract_links(changed), batch_id)

        event_keys = _union_keys(changed, changed.selectExpr("explode(event_keys)"))
        fight_key_arrays = changed.select("fight_keys").union(
            digest_log.look_up(event_keys).select("fight_keys")
        )
        affected_keys = _union_keys(
            event_keys, fight_key_arrays.selectExpr("explode(fight_keys)")
        )
        with_events = _union_keys(
            affected_keys, link_log.look_up(affected_keys).select("parent")
        )
        with_listings = _union_keys(
            with_events, link_log.look_up(with_events).select("parent")
        )

        subgraph = materialize(digest_log.look_up(with_listings), "digests")
        subgraph_seeds = seeds.join(with_listings, "url_key", "left_semi")
        current_fights = (
            walk(subgraph_seeds, lambda requests: subgraph)
            .keyed_fights()
            .join(affected_keys, "url_key")
        )
        previous_fights = fight_log.look_up(affected_keys, before=batch_id).filter(
            "fight_link IS NOT NULL"
        )
        fight_log.commit(
            derive(
                changed_rows(current_fights, previous_fights, ["url_key"]),
                batch=f"{batch_id}L",
            ),
            batch_id,
        )

    return start_foreach_batch(digests, output, process_batch, trigger_interval)


def read_harvest(spark: SparkSession, output: str) -> DataFrame:
    """Return the harvested fights as of the last committed batch."""
    return (
        _get_fights_changelog(spark, output)
        .read()
        .filter("fight_link IS NOT NULL")
        .drop("url_key", "batch")
    )


def _get_fights_changelog(spark: SparkSession, output: str) -> ChangeLog:
    """Return the change log of fights by key. A row with a null ``fight_link`` is a tombstone."""
    schema = f"{text_schema(('url_key', *HARVESTED_COLUMNS))}, batch bigint"
    keep_latest = partial(latest, keys=["url_key"], order=["batch"])
    return _url_keyed_log(spark, f"{output}/fights", schema, keep_latest)


def _get_changed_versions(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the old and new digests of each page whose current content ``incoming`` changes."""
    previous = materialize(previous, "digests")
    versions = previous.union(latest_fetch(previous.union(incoming))).drop(*FETCH_ORDER)
    return materialize(
        versions.groupBy(versions.columns).count().filter("count = 1"), "changed"
    )


def _extract_links(digests: DataFrame) -> DataFrame:
    """Return each event or fight key that the pages link to, with its ``parent`` page."""
    targets_expr = "explode(array_compact(event_keys || fight_keys))"
    return digests.selectExpr(targets_expr, "url_key").toDF("url_key", "parent")


def _union_keys(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
    combined = keys.select("url_key").union(other_keys).filter("url_key IS NOT NULL")
    return materialize(combined.distinct(), "keys")

"""Streaming queries that schedule requests for a running crawl and monitor it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringside.functions.dates import truncate_to_hour
from ringside.functions.urls import key_host
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.fetches import USABLE
from ringside.operators.links import filter_valid_urls, link_requests
from ringside.sources.change_log import ChangeLog
from ringside.streaming.runtime import start_foreach_batch

_FRONTIER_TIMES = ("first_found_at", "first_tried_at", "first_usable_at")

# The predicate that selects the fetches for each hourly count.
_HEALTH_COUNTS = {
    "n_fetches": "true",
    "n_usable": "usable",
    "n_3xx": "status >= 300 AND status < 400",
    "n_errors": "status >= 400",
    "n_timeouts": "status IS NULL",
}


def start_request_queue(
    links: DataFrame,
    fetches: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enqueue each linked URL once, unless it has already appeared in the ``fetches`` stream.

    Fetched and linked keys share one keyed state, so a batch processes only its own rows. A key is
    new if all its observations are links with the same batch timestamp.
    """
    linked = link_requests(links).selectExpr("url_key", "struct(link_id, url) AS link")
    observations = linked.unionByName(
        filter_valid_urls(fetches).select("url_key"), allowMissingColumns=True
    )
    # Counts do not work here: Spark drops them from the state when only one stream has new rows.
    url_state = aggregate_by(
        derive(observations, batch_time="current_timestamp()"),
        ["url_key"],
        first_link="min(link)",
        is_new="min(batch_time) = max(batch_time) AND NOT any(link IS NULL)",
    )
    new_requests = url_state.filter("is_new").select("url_key", "first_link.*")
    return start_foreach_batch(
        new_requests,
        output,
        _queue_log(links.sparkSession, output).commit,
        trigger_interval,
    )


def read_request_queue(spark: SparkSession, output: str) -> DataFrame:
    """Return each queued ``url_key`` with the ``link_id`` and ``url`` of one link to it."""
    return _queue_log(spark, output).read()


def _queue_log(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{output}/queue", "url_key string, link_id bigint, url string"
    )


def start_frontier(
    links: DataFrame,
    fetches: DataFrame,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Track the crawl state of every linked URL: pending, failed or fetched.

    Each key needs only a few minimum timestamps, which can be merged in any order. This avoids a
    stream-stream join and streaming state: each batch commits its observations, and the change log
    merges the batches.
    """
    discovered = link_requests(links).selectExpr(
        "url_key", "found_at AS first_found_at"
    )
    attempted = filter_valid_urls(fetches).selectExpr(
        "url_key",
        "fetched_at AS first_tried_at",
        f"IF({USABLE}, fetched_at, NULL) AS first_usable_at",
    )
    observations = discovered.unionByName(attempted, allowMissingColumns=True)
    return start_foreach_batch(
        observations,
        output,
        _frontier_log(links.sparkSession, output).commit,
        trigger_interval,
    )


def read_frontier(spark: SparkSession, output: str) -> DataFrame:
    """Return each linked key's ``state``, ``first_found_at`` and ``first_usable_at``."""
    linked = _frontier_log(spark, output).read().filter("first_found_at IS NOT NULL")
    state_expr = """CASE
        WHEN first_usable_at IS NOT NULL THEN 'fetched'
        WHEN first_tried_at IS NOT NULL THEN 'failed'
        ELSE 'pending' END AS state"""
    return linked.selectExpr("url_key", state_expr, "first_found_at", "first_usable_at")


def _frontier_log(spark: SparkSession, output: str) -> ChangeLog:
    schema = "url_key string, " + ", ".join(
        f"{name} timestamp_ntz" for name in _FRONTIER_TIMES
    )
    return ChangeLog(
        spark, f"{output}/frontier", schema, _merge_earliest_times, "url_key"
    )


def _merge_earliest_times(sightings: DataFrame) -> DataFrame:
    return aggregate_by(
        sightings, ["url_key"], **{name: f"min({name})" for name in _FRONTIER_TIMES}
    )


def start_fetch_health(
    fetches: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count usable, redirected and failed fetches per host and hour, deduplicated by fetch ID."""
    outcomes = filter_valid_urls(fetches).selectExpr(
        "fetch_id",
        f"{key_host('url_key')} AS host",
        f"{truncate_to_hour('fetched_at')} AS hour_start",
        "status",
        f"{USABLE} AS usable",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = {
            name: f"count_if({predicate})" for name, predicate in _HEALTH_COUNTS.items()
        }
        hourly_counts = aggregate_by(batch_df, ["host", "hour_start"], **count_exprs)
        _health_log(batch_df.sparkSession, output).commit(hourly_counts, batch_id)

    return start_foreach_batch(
        outcomes.dropDuplicates(["fetch_id"]), output, process_batch, trigger_interval
    )


def read_fetch_health(spark: SparkSession, output: str) -> DataFrame:
    """Return the current fetch counts per host and hour."""
    return _health_log(spark, output).read()


def _health_log(spark: SparkSession, output: str) -> ChangeLog:
    def sum_counts(hourly_counts: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in _HEALTH_COUNTS}
        return aggregate_by(hourly_counts, ["host", "hour_start"], **sum_exprs)

    count_fields = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
    schema = f"host string, hour_start timestamp_ntz, {count_fields}"
    return ChangeLog(spark, f"{output}/fetch_health", schema, sum_counts)

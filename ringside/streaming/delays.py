"""Delay from link discovery to fetch, computed by a stream-stream interval join with bounded state.

Both streams are first deduplicated to one *observation* per URL and hour, so even a heavily linked
and polled URL yields only one pair per hour of the horizon. Watermarks let Spark evict old
observations from state. Late rows are not dropped: they are joined with the stored observations.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ringside.functions.dates import truncate_to_hour
from ringside.operators.columns import aggregate_by
from ringside.operators.links import filter_valid_urls, link_requests
from ringside.sources.change_log import ChangeLog
from ringside.streaming.runtime import start_foreach_batch, deduplicate_stream
from ringside.workspace import materialize

_OBSERVATION_KEY = ["url_key", "hour"]
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


class DelayConfig(NamedTuple):
    """Interval join settings. A fetch matches a link if it follows within ``horizon_hours``.

    Rows up to ``lateness_hours`` behind the latest event time are joined in streaming state. That
    setting does not affect the results. Neither value may change for an existing output directory.
    """

    horizon_hours: int = 72
    lateness_hours: int = 7 * 24


def fetch_delays(
    links: DataFrame, fetches: DataFrame, config: DelayConfig = DelayConfig()
) -> DataFrame:
    """Compute delays in batch mode, per ``url_key`` and ``found_hour`` in which it was linked.

    ``wait_hours`` is the time from ``found_hour`` to the first request for the URL in that hour or
    later. It is null if there was no request within the horizon.
    """
    linked, fetched = (df.distinct() for df in _hourly_observations(links, fetches))
    return _build_delay_report(
        _merged(linked.union(_join_wait_times(linked, fetched, config)))
    )


def start_fetch_delays(
    links: DataFrame,
    fetches: DataFrame,
    output: str,
    config: DelayConfig = DelayConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally compute ``fetch_delays`` from the two streams."""
    spark = links.sparkSession
    observations = _hourly_observations(links, fetches)
    observation_log = _observation_log(spark, output)
    stats_log = _batch_stats_log(spark, output)
    # The watermark delay includes the horizon, as an on-time fetch may match a link that old.
    lateness = f"{config.lateness_hours} hours"
    watermark_delay = f"{sum(config)} hours"
    watermarked = (df.withWatermark("hour", watermark_delay) for df in observations)
    linked, fetched = (deduplicate_stream(df, _OBSERVATION_KEY) for df in watermarked)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = observation_log.commit(batch_df, batch_id).filter(
            "linked OR fetched"
        )
        # The watermark trails the cutoff by one horizon, so newer rows have all matches in state.
        (max_event_time,) = stats_log.read(batch_id).selectExpr("max(newest)").first()
        cutoff = f"timestamp_seconds({'NULL' if max_event_time is None else max_event_time}) - INTERVAL {lateness}"
        stats = {
            "newest": "max(unix_seconds(hour))",
            "n_late": f"count_if(hour <= {cutoff})",
        }
        stats = aggregate_by(
            incoming, [], batch=f"{batch_id}L", n_sightings="count(*)", **stats
        )
        if stats_log.commit(stats, batch_id).first().n_late:
            history = materialize(
                observation_log.look_up(incoming.filter(f"hour <= {cutoff}")),
                "sightings",
            )
            wait_times = _join_wait_times(
                history.filter("linked"), history.filter("fetched"), config
            )
            _late_waits_log(spark, output).commit(wait_times, batch_id)

    combined = (
        _join_wait_times(linked, fetched, config)
        .union(observations[0])
        .union(observations[1])
    )
    return start_foreach_batch(combined, output, process_batch, every, mode="append")


def read_fetch_delays(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``fetch_delays`` result for all rows processed so far."""
    return _build_delay_report(
        _merged(
            _observation_log(spark, output)
            .read()
            .union(_late_waits_log(spark, output).read())
        )
    )


def read_late_observation_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the total (``n_sightings``) and late (``n_late``) observation counts per ``batch``.

    Late observations are those that had to be joined with the stored ones.
    """
    return _batch_stats_log(spark, output).read().drop("newest")


def _hourly_observations(
    links: DataFrame, fetches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def to_observations(rows: DataFrame, time_col: str, is_link: bool) -> DataFrame:
        # Watermarks require a TIMESTAMP column, and a cast would depend on the session time zone.
        hour_expr = f"timestamp_seconds(timestampdiff(SECOND, {_EPOCH}, {truncate_to_hour(time_col)})) AS hour"
        flag_exprs = (f"{is_link} AS linked", f"{not is_link} AS fetched")
        return rows.selectExpr(
            "url_key", hour_expr, *flag_exprs, "int(NULL) AS wait_hours"
        )

    linked = to_observations(link_requests(links), "found_at", is_link=True)
    return linked, to_observations(
        filter_valid_urls(fetches), "fetched_at", is_link=False
    )


def _join_wait_times(
    linked: DataFrame, fetched: DataFrame, config: DelayConfig
) -> DataFrame:
    requests = fetched.selectExpr("url_key AS fetched_key", "hour AS fetched_hour")
    join_condition = f"""url_key = fetched_key AND fetched_hour >= hour
        AND fetched_hour <= hour + INTERVAL {config.horizon_hours} HOURS"""
    return linked.join(requests, expr(join_condition)).selectExpr(
        *(*_OBSERVATION_KEY, "false AS linked", "false AS fetched"),
        "int((unix_seconds(fetched_hour) - unix_seconds(hour)) DIV 3600) AS wait_hours",
    )


def _merged(rows: DataFrame) -> DataFrame:
    flag_exprs = {"linked": "bool_or(linked)", "fetched": "bool_or(fetched)"}
    return aggregate_by(
        rows, _OBSERVATION_KEY, **flag_exprs, wait_hours="min(wait_hours)"
    )


def _build_delay_report(observations: DataFrame) -> DataFrame:
    found_hour_expr = (
        f"timestampadd(SECOND, unix_seconds(hour), {_EPOCH}) AS found_hour"
    )
    return observations.filter("linked").selectExpr(
        "url_key", found_hour_expr, "wait_hours"
    )


def _observation_log(
    spark: SparkSession, output: str, name: str = "sightings"
) -> ChangeLog:
    schema = "url_key string, hour timestamp, linked boolean, fetched boolean, wait_hours int"
    return ChangeLog(spark, f"{output}/{name}", schema, _merged, "url_key")


def _late_waits_log(spark: SparkSession, output: str) -> ChangeLog:
    return _observation_log(spark, output, "late_waits")


def _batch_stats_log(spark: SparkSession, output: str) -> ChangeLog:
    schema = "batch bigint, n_sightings bigint, n_late bigint, newest bigint"
    return ChangeLog(spark, f"{output}/batches", schema)

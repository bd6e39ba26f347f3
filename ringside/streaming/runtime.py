"""Shared streaming helpers: the Parquet and ``foreachBatch`` sinks, and deduplication."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringside.operators.columns import derive
from ringside.workspace import scratch_scope

_SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key across all batches, salting to handle skew. The state holds only keys.

    Streaming deduplication has no map-side step, so all rows of a hot key would be shuffled to one
    task. They are first deduplicated per salt bucket, which is derived from the input partition ID.
    """
    salted = derive(stream, _lane=f"pmod(spark_partition_id(), {_SALT_BUCKETS})")
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )


def append_to_table(
    stream: DataFrame,
    output: str,
    table: str,
    trigger_interval: str | None,
    partition_by: str | None = None,
) -> StreamingQuery:
    """Append the stream to a Parquet table under ``output`` with exactly-once semantics."""
    writer = _build_stream_writer(stream, output, trigger_interval)
    return writer.start(f"{output}/{table}", "parquet", partitionBy=partition_by)


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. A restart replays an interrupted batch.

    For an aggregation, a batch holds the groups that received rows. Joins require ``append`` mode.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream, output, trigger_interval)
        .outputMode(mode)
        .foreachBatch(process_with_cleanup)
        .start()
    )


def read_batch_file_paths(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Read the ``path`` of each file in a batch from the checkpoint of a single-source stream.

    Unlike the batch's rows, the checkpoint also covers empty files.
    """

    def read_log_entries(
        log_name: str, entry_ids: Iterable[int], schema: str
    ) -> DataFrame:
        file_names = ",".join(f"{n},{n}.compact" for n in entry_ids)
        return spark.read.json(
            f"{output}/checkpoint/{log_name}/{{{file_names}}}", schema
        ).dropna()

    # After a restart, one batch may span several offsets in the file source's log.
    offsets = read_log_entries(
        "offsets", (batch_id - 1, batch_id), "logOffset long"
    ).collect()
    *_, previous_offset, end_offset = sorted([-1, *(offset for (offset,) in offsets)])
    files = read_log_entries(
        "sources/0",
        range(previous_offset + 1, end_offset + 1),
        "path string, batchId long",
    )
    return files.filter(f"batchId > {previous_offset}").select("path").distinct()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    stream: DataFrame, output: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a writer triggered at an interval such as ``1 minute``, or else by ``availableNow``."""
    writer = stream.writeStream.option("checkpointLocation", f"{output}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )

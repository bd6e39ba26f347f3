"""Pair each document with the preceding document's text, shuffling the texts only once.

An unpartitioned window would run in a single task. Instead, rows are split into balanced range
partitions computed from the keys alone, and the last row of each partition is replicated to the
start of the next.
"""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, struct

from ringside.functions.sql import quote
from ringside.llm.rows import expand_duplicates, row_key
from ringside.operators.columns import derive, aggregate_by
from ringside.workspace import materialize, get_shuffle_partitions


def with_preceding_text(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``preceding_text``, the previous row's text in id order, with wraparound.

    The first row gets the last row's text, and a single row gets its own. Null ids sort last, and
    distinct rows with the same id are ordered by row hash. Duplicate rows share one position; if
    any exist, they are aggregated first, which costs extra shuffling. Null texts stay null.
    """
    keyed_df = docs.select(row_key(docs, id_col), struct("*").alias("row"))
    key_counts_df = materialize(
        aggregate_by(keyed_df, ["key"], _copies="count(*)"), "keys"
    )
    partitioned_keys_df = key_counts_df.repartitionByRange(
        get_shuffle_partitions(docs.sparkSession), "key"
    )
    ranges = derive(partitioned_keys_df, range="spark_partition_id()")
    ranges = aggregate_by(
        ranges, ["range"], last="max(key)", repeats="max(_copies) > 1"
    ).collect()
    upper_bounds = [tuple(row.last) for row in sorted(ranges)]
    has_duplicates = any(row.repeats for row in ranges)
    if has_duplicates:
        keyed_df = aggregate_by(keyed_df, ["key"], row="first(row)", _copies="count(*)")

    replicated_df = keyed_df.select(
        "*", posexplode(_target_ranges(upper_bounds)).alias("borrowed", "range")
    )
    window = "OVER (PARTITION BY range ORDER BY borrowed DESC, key)"
    partitioned_df = replicated_df.repartitionById(max(len(upper_bounds), 1), "range")
    lagged_df = derive(
        partitioned_df, preceding=f"lag(row.{quote(text_col)}) {window}"
    ).filter("borrowed = 0")
    if has_duplicates:
        lagged_df = expand_duplicates(materialize(lagged_df, "neighbours"))
    input_cols = (f"row.{quote(name)}" for name in docs.drop("preceding_text").columns)
    return lagged_df.selectExpr(*input_cols, "preceding AS preceding_text")


def _target_ranges(upper_bounds: list[tuple]) -> Column:
    """Return the partition id of each ``key``, plus the next id if the key is an upper bound."""

    def get_partition_ids(key: tuple) -> list[int]:
        index = bisect_left(upper_bounds, key)
        return (
            [index, (index + 1) % len(upper_bounds)]
            if key == upper_bounds[index]
            else [index]
        )

    @arrow_udf("array<int>")
    def assign_partitions(keys: pa.Array) -> pa.Array:
        fields = (field.to_pylist() for field in keys.flatten())
        return pa.array(map(get_partition_ids, zip(*fields)), pa.list_(pa.int32()))

    return assign_partitions("key")

"""Compact, mergeable sketches that avoid shuffling entire key sets.

Each task sketches its own rows. Table-wide sketches are merged in two stages so that no single task
receives every partial sketch.
"""

from pyspark.sql import DataFrame, SparkSession

from ringside.functions.sql import literal, literals, quote
from ringside.operators.columns import derive, aggregate_by
from ringside.workspace import can_broadcast

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_REGISTER_BITS = 14

# This many counters keeps the frequency error below 0.05% of the total row count.
_NUM_COUNTERS = 6000
_MIN_SUPPORTED_SHARE = 0.001

_MERGE_GROUP = "pmod(spark_partition_id(), 256)"

# About 26 bits per key, for a false positive rate of 0.1%.
_FILTER_KEYS_PER_WORD = 2.5
_FILTER_BITS_PER_KEY = 7


def distinct_sketch(value: str) -> str:
    """Return a SQL aggregate that builds a HyperLogLog sketch of non-null values of any type."""
    return f"hll_sketch_agg(nvl2({value}, xxhash64({value}), NULL), {_DISTINCT_REGISTER_BITS})"


def approx_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact ``non_null`` and estimated ``n_distinct`` counts."""
    column_stats = ", ".join(
        f"""struct({literal(name)} AS column_name,
            count({quote(name)}) AS n, {distinct_sketch(quote(name))} AS sketch)"""
        for name in df.columns
    )
    partial = aggregate_by(
        derive(df, _group=_MERGE_GROUP), ["_group"], columns=f"array({column_stats})"
    )
    # An empty table produces no groups, but still needs a result row for each column.
    defaults = df.sparkSession.sql(
        f"SELECT explode(array({literals(df.columns)})), 0L, NULL"
    )
    return aggregate_by(
        partial.selectExpr("inline(columns)").union(defaults),
        ["column_name"],
        non_null="sum(n)",
        n_distinct="hll_sketch_estimate(hll_union_agg(sketch, true))",
    )


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values estimated to cover at least ``min_share`` of non-null rows, with ``n_rows``."""
    if min_share < _MIN_SUPPORTED_SHARE:
        raise ValueError(
            f"Shares below {_MIN_SUPPORTED_SHARE} are too fine for the sketch"
        )
    value = quote(column)
    partial = aggregate_by(
        derive(df.filter(f"{value} IS NOT NULL"), _group=_MERGE_GROUP),
        ["_group"],
        sketch=f"approx_top_k_accumulate({value}, {_NUM_COUNTERS})",
        n="count(*)",
    )
    # Without a grouping key, Spark would also merge the sketches of empty partitions and fail.
    merged = aggregate_by(
        derive(partial, _group="0"),
        ["_group"],
        sketch=f"approx_top_k_combine(sketch, {_NUM_COUNTERS})",
        total="sum(n)",
    )
    top_k = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {int(2 / min_share)}))"
    )
    return top_k.filter(f"count >= total * {min_share}").selectExpr(
        f"item AS {value}", "count AS n_rows"
    )


def save_bloom_filter(df: DataFrame, column: str, path: str) -> None:
    """Save a Bloom filter of the column's non-null values, sized to fit, overwriting ``path``.

    This is a blocked Bloom filter: all bits for a value fall in one 64-bit word, and each word is a
    row. At any size, it is an ordinary table that is built by an aggregation and probed by a join.
    """
    value = quote(column)
    non_null = df.filter(f"{value} IS NOT NULL")
    n_distinct = approx_profile(non_null.select(value)).first().n_distinct
    n_words = int(n_distinct / _FILTER_KEYS_PER_WORD) + 1
    words = aggregate_by(
        _with_bloom_bits(non_null, value, n_words), ["_word"], bits="bit_or(_bits)"
    )
    words = words.selectExpr("_word AS word", "bits", f"{n_words}L AS n_words")
    words.write.parquet(path, mode="overwrite")


def drop_probable_members(df: DataFrame, column: str, path: str) -> DataFrame:
    """Return the column's distinct values that are definitely not in the saved Bloom filter.

    Values are grouped by filter word, which deduplicates them before the shuffle and leaves them
    partitioned for the join. Groups stay small unless the input has far more values than the
    filter, so a filter that is small enough is broadcast instead.
    """
    words = _read_bloom_filter(df.sparkSession, path)
    value = quote(column)
    size_row = words.select("n_words").first()
    probes = _with_bloom_bits(
        df.filter(f"{value} IS NOT NULL"), value, size_row.n_words if size_row else 1
    )
    filter_bits = words.selectExpr("word AS _word", "bits AS _stored")
    is_new = "NOT (_stored & _bits) <=> _bits"
    if size_row is None or can_broadcast(filter_bits):
        return (
            probes.join(filter_bits, "_word", "left")
            .filter(is_new)
            .select(value)
            .distinct()
        )
    values_by_word = aggregate_by(probes, ["_word"], values=f"collect_set({value})")
    joined = values_by_word.join(filter_bits, "_word", "left")
    joined = joined.selectExpr(f"explode(values) AS {value}", "_stored")
    return (
        _with_bloom_bits(joined, value, size_row.n_words).filter(is_new).select(value)
    )


def _read_bloom_filter(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word bigint, bits bigint, n_words bigint").parquet(path)


def _with_bloom_bits(df: DataFrame, value: str, n_words: int) -> DataFrame:
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64('bits', {value}), {6 * n}) & 63))"
        for n in range(_FILTER_BITS_PER_KEY)
    )
    return derive(df, _word=f"pmod(xxhash64({value}), {n_words}L)", _bits=bitmask)

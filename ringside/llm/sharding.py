"""Sharding that preserves the source distribution, using proportional stratified interleaving.

Each source's rows are randomly ordered and spaced evenly between 0 and 1. Sorting all rows by that
fraction interleaves the sources in proportion to their sizes, so any contiguous range of rows,
including any shard or part of a shard, has the same source distribution as the corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringside.functions.sql import quote
from ringside.llm.prefix_sums import prefix_sums, range_bits, shuffled_prefix_sums
from ringside.llm.rows import apply_decisions, number_duplicates, row_key
from ringside.operators.columns import derive
from ringside.workspace import materialize


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot``, a consecutive 0-based index in the shard.

    Shard row counts differ by at most one, so some shards are empty if there are fewer rows than
    shards. Null is treated as its own source. Duplicate rows and rows with null ids each get a slot
    and are distributed like distinct rows. Ties on the fraction are broken by id, nulls last.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    source = expr(f"struct({quote(source_col)} AS name) AS source")
    keys = docs.select(row_key(docs, id_col), source)
    ranked = shuffled_prefix_sums(number_duplicates(keys), "source", seed, rank="1L")

    # Give each source its own offset, or all small sources would cluster in the middle shards.
    offset = f"pmod(xxhash64({seed}L, source), 1048576) / 1048576"
    fractions = ranked.selectExpr(
        "key", f"(rank_before + {offset}) / rank_total AS fraction"
    )
    fractions = materialize(derive(fractions, corpus="0"), "fractions")
    range_expr = f"floor(fraction * {2 ** range_bits(docs.sparkSession)})"
    positions = prefix_sums(
        fractions, "corpus", range_expr, "fraction, key", place="1L"
    )

    sharded = derive(positions, shard=f"int(place_before * {n_shards} DIV place_total)")
    shard_start = f"(shard * place_total + {n_shards - 1}) DIV {n_shards}"
    slots = sharded.selectExpr("key", "shard", f"place_before - {shard_start} AS slot")
    return apply_decisions(docs, slots, id_col)


def write_shards(sharded: DataFrame, n_shards: int, path: str) -> None:
    """Write the output of ``assign_shards`` to a new path, one file per shard, sorted by slot.

    Empty shards produce no file, and an empty DataFrame only creates the directory.
    """
    by_shard = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    by_shard.write.parquet(path, partitionBy="shard")

"""Running totals within arbitrarily large groups, using only DataFrame operations."""

from pyspark.sql import DataFrame, SparkSession

from ringside.operators.columns import derive, aggregate_by
from ringside.workspace import get_shuffle_partitions


def range_bits(spark: SparkSession) -> int:
    """Return log2 of the range count, sized to give each task a few ranges per group."""
    return (4 * get_shuffle_partitions(spark) - 1).bit_length()


def prefix_sums(
    rows: DataFrame, group_col: str, range_expr: str, order: str, **values: str
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named value.

    These are the exclusive prefix sum and the total within each group. ``group_col`` must not
    contain nulls. ``range_expr``, ``order`` and ``values`` are SQL expressions, and ``range_expr``
    assigns increasing ids to contiguous ranges of ``order``. Each range is sorted and summed
    independently, then offset by the total of the preceding ranges, so no task has to process an
    entire group. ``rows`` is scanned twice.
    """
    rows = derive(rows, _range=range_expr)
    keys = [group_col, "_range"]
    group_window = (
        f"OVER (PARTITION BY {group_col} ORDER BY _range ROWS UNBOUNDED PRECEDING)"
    )
    range_window = f"OVER (PARTITION BY {group_col}, _range ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    sum_exprs, offset_exprs, prefix_exprs = {}, {}, {}
    for name, value in values.items():
        sum_exprs[name] = f"sum({value})"
        offset_exprs[f"{name}_before"] = f"sum({name}) {group_window} - {name}"
        offset_exprs[f"{name}_total"] = f"sum({name}) OVER (PARTITION BY {group_col})"
        prefix_exprs[f"{name}_before"] = (
            f"{name}_before + sum({value}) {range_window} - ({value})"
        )
    offsets_df = derive(aggregate_by(rows, keys, **sum_exprs), **offset_exprs).drop(
        *values
    )
    return derive(rows.join(offsets_df, keys), **prefix_exprs).drop("_range")


def shuffled_prefix_sums(
    rows: DataFrame, group_col: str, seed: int, **values: str
) -> DataFrame:
    """Compute ``prefix_sums`` in a random order given by a seeded hash of ``key`` and ``copy``.

    Hashes are uniformly distributed, so their high bits give balanced ranges without sampling.
    """
    hashed_df = derive(rows, _draw=f"xxhash64({seed}L, key, nullif(copy, 0))")
    range_expr = f"shiftright(_draw, {64 - range_bits(rows.sparkSession)})"
    return prefix_sums(
        hashed_df, group_col, range_expr, "_draw, key, copy", **values
    ).drop("_draw")

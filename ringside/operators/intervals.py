"""Validity intervals and point-in-time lookups against them.

Timestamps and intervals are never joined pairwise. A key with a million of each costs a few sorts
and at most forty small rows per interval or timestamp, distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.sequences import asof_join, with_position, with_previous
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


def with_validity(versions: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``valid_from`` (the row's time) and ``valid_to`` (its key's next time, or null).

    ``order`` starts with the time column and must be unique within a key. ``versions`` is read
    twice, and only its key and order columns are sorted.
    """
    time_col = quote(order[0])
    version_keys = versions.select(key, *order)
    version_keys = with_previous(
        derive(version_keys, _step="struct(*)"), [key], order, "_step"
    )
    end_times = version_keys.filter("previous IS NOT NULL").selectExpr(
        "previous.*", f"{time_col} AS valid_to"
    )
    return derive(versions, valid_from=time_col).join(end_times, [key, *order], "left")


def min_valid_value(
    timestamps: DataFrame, intervals: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the minimum ``value`` valid at each distinct key and time in ``timestamps``.

    An interval has the key and a ``value``, and covers ``[valid_from, valid_to)``. It is open-ended
    if ``valid_to`` is null. Timestamps that no interval covers are omitted.

    Each key's timestamps are numbered, and as-of joins map each interval to a range of positions.
    As in a segment tree, the range is covered by cells of size 1, 2, 4, ... Each cell holds its
    minimum value, and a timestamp probes only the one cell per level that contains it.
    """
    numbered = with_position(
        timestamps.select(key, time_col).distinct(), [key], [time_col]
    )
    numbered = materialize(numbered, "moments")

    def count_before(ranges: DataFrame, bound_col: str, output_col: str) -> DataFrame:
        counts = numbered.selectExpr(
            quote(key), _nulls_last_time(time_col), "position"
        ).toDF(key, bound_col, output_col)
        return asof_join(
            derive(ranges, **{bound_col: _nulls_last_time(bound_col)}),
            counts,
            [key],
            bound_col,
            strict=True,
        )

    ranges = count_before(intervals, "valid_to", "high").filter("high IS NOT NULL")
    ranges = count_before(
        ranges.select(key, "value", "valid_from", "high"), "valid_from", "low"
    )

    # Of the cells fully within positions low + 1 to high, each level needs only the first and last.
    levels = derive(
        derive(ranges, level=_levels("high")),
        first_cell="shiftright(coalesce(low, 0), level) + 1",
        last_cell="shiftright(high + 1, level) - 1",
    )
    cells = derive(
        levels.filter("first_cell <= last_cell"), cell="stack(2, first_cell, last_cell)"
    )
    cell_key = [key, "level", "cell"]
    probes = derive(
        derive(numbered, level=_levels("position")), cell="shiftright(position, level)"
    )
    cell_minimums = aggregate_by(cells, cell_key, value="min(value)")
    matched = salted_join(probes, cell_minimums, cell_key, may_broadcast=False)
    return aggregate_by(matched, [key, time_col], value="min(value)")


def _nulls_last_time(time_col: str) -> str:
    """Return a SQL sort key for the time column that orders nulls last."""
    return f"struct({quote(time_col)} IS NULL AS never, {quote(time_col)} AS at)"


def _levels(position: str) -> str:
    return f"explode(sequence(0, length(bin({position})) - 1))"

"""Skew-resistant lag, row numbering, as-of joins and run detection over each key's ordered rows.

A window partitioned by key puts all of a key's rows in one task. These operators first
range-partition the table by (key, order) into equal-sized slices, so a hot key spans many slices,
and evaluate windows per slice. Only one key can cross each slice boundary, so the carry-over state
is one row per slice and is broadcast. ``order`` must be unique within a key, and only the as-of
join accepts null keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import quote, quote_all
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.versions import latest
from ringside.workspace import materialize, get_shuffle_partitions


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add ``previous``: the column's value in the key's preceding row, null in its first row."""
    sliced = materialize(_with_slice_id(df, keys, order), "slices")
    slice_window = _slice_window(keys, order)
    carry_over = latest(sliced, ["_slice"], [*keys, *order]).selectExpr(
        *map(quote, keys), "_slice + 1 AS _slice", f"{quote(column)} AS _end"
    )
    previous = f"IF(row_number() {slice_window} = 1, _end, lag({quote(column)}) {slice_window})"
    joined = _repartition_by_slice(sliced).join(
        carry_over.hint("broadcast"), [*keys, "_slice"], "left"
    )
    return derive(joined, previous=previous).drop("_slice", "_end")


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    sliced = materialize(_with_slice_id(df, keys, order), "slices")
    slice_keys = [*keys, "_slice"]
    offset_expr = f"sum(n) OVER (PARTITION BY {quote_all(keys)} ORDER BY _slice) - n"
    offsets = derive(
        aggregate_by(sliced, slice_keys, n="count(*)"), _offset=offset_expr
    ).drop("n")
    joined = _repartition_by_slice(sliced).join(
        offsets.filter("_offset > 0").hint("broadcast"), slice_keys, "left"
    )
    position = f"coalesce(_offset, 0) + row_number() {_slice_window(keys, order)}"
    return derive(joined, position=position).drop("_slice", "_offset")


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    strict: bool = False,
    forward: bool = False,
) -> DataFrame:
    """Join each row to the latest ``history`` row for its key at or before its time.

    ``forward`` matches the earliest row at or after that time instead, and ``strict`` excludes
    equal times. The remaining history columns are added, and are null if there is no match; a null
    key or time never matches. ``history`` must have at most one row per key and time, while ``df``
    may have any number. The inputs are unioned and sorted, and each state is filled along the
    timeline, which avoids a range join.
    """
    sort_cols = [*map(quote, keys), quote(time_col)]
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in sort_cols)
    state_struct = (
        f"struct({quote_all(history.drop(*keys, time_col).columns)}) AS _state"
    )
    # On equal times, the state sorts before or after all rows. Hashing lets tied rows span slices.
    tiebreaker = 2**31 if strict != forward else -(2**31) - 1
    states = history.filter(not_null).selectExpr(
        *sort_cols, state_struct, f"{tiebreaker}L AS _turn"
    )
    probes = df.selectExpr(*sort_cols, "struct(*) AS _row", "bigint(hash(*)) AS _turn")
    timeline = materialize(
        probes.unionByName(states, allowMissingColumns=True), "timeline"
    )
    timeline = materialize(
        _with_slice_id(timeline, keys, [time_col, "_turn"]), "slices"
    )

    # A row's state may be many slices away, but is then that slice's last in the fill direction.
    key_cols = quote_all(keys)
    sort_key = f"struct({', '.join(sort_cols)}, _turn)"
    first_agg, last_agg, step, direction = (
        ("max", "min", -1, "DESC") if forward else ("min", "max", 1, "ASC")
    )
    last_state_expr = f"{last_agg}_by(struct({key_cols}, _state), {sort_key})"
    last_states = aggregate_by(
        timeline.filter("_state IS NOT NULL"), ["_slice"], _edge=last_state_expr
    )
    first_keys = aggregate_by(
        timeline, ["_slice"], _edge=f"{first_agg}(struct({key_cols}))"
    )
    boundaries = last_states.selectExpr("_edge.*", f"_slice + {step} AS _slice")
    boundaries = boundaries.unionByName(
        first_keys.select("_edge.*", "_slice"), allowMissingColumns=True
    )
    carry_expr = (
        f"last(_state, true) OVER (PARTITION BY {key_cols} ORDER BY _slice {direction})"
    )
    carry_over = (
        derive(boundaries, _carried=carry_expr).filter("_state IS NULL").drop("_state")
    )

    joined = _repartition_by_slice(timeline).join(
        carry_over.hint("broadcast"), [*keys, "_slice"], "left"
    )
    slice_window = f"OVER (PARTITION BY {key_cols}, _slice ORDER BY {quote(time_col)} {direction}, _turn {direction})"
    matched_state = (
        f"IF({not_null}, coalesce(last(_state, true) {slice_window}, _carried), NULL)"
    )
    return (
        derive(joined, _state=matched_state)
        .filter("_row IS NOT NULL")
        .select("_row.*", "_state.*")
    )


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same value in ``column``.

    The result has the keys, ``run`` (1-based), the column, ``length``, and the structs ``first``
    and ``last``, which hold the ``order`` columns of the run's first and last rows.
    """
    value = quote(column)
    sort_key = f"struct({quote_all(order)})"
    slice_keys = [*keys, "_slice"]
    sliced = _repartition_by_slice(_with_slice_id(df, keys, order))
    slice_window = _slice_window(keys, order)
    is_run_start = f"row_number() {slice_window} = 1 OR NOT {value} <=> lag({value}) {slice_window}"
    sliced = derive(
        sliced, _starts=is_run_start, length="1", first=sort_key, last=sort_key
    )

    def merge_runs(segments: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        run_aggs = {"length": "sum(length)", "first": "min(first)", "last": "max(last)"}
        return aggregate_by(
            segments, [*group_keys, "run"], **{column: f"first({value})"}, **run_aggs
        )

    partial_runs = materialize(
        merge_runs(derive(sliced, run=f"count_if(_starts) {slice_window}"), slice_keys),
        "runs",
    )

    # Run numbers are still local to each slice, and a run may continue from the previous slice.
    key_window = f"OVER (PARTITION BY {quote_all(keys)} ORDER BY _slice)"
    slice_summaries = aggregate_by(
        partial_runs,
        slice_keys,
        _runs="max(run)",
        _opens=f"min_by({value}, run)",
        _closes=f"max_by({value}, run)",
    )
    continues_run = (
        f"row_number() {key_window} > 1 AND _opens <=> lag(_closes) {key_window}"
    )
    offsets = derive(slice_summaries, _goes_on=continues_run).selectExpr(
        *map(quote, slice_keys),
        f"sum(_runs - int(_goes_on)) {key_window} - _runs AS _offset",
    )
    joined = partial_runs.join(
        offsets.filter("_offset > 0").hint("broadcast"), slice_keys, "left"
    )
    return merge_runs(derive(joined, run="run + coalesce(_offset, 0)"), keys)


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_slice``.

    Spark uses sampled rows as upper bounds, so only the last slice can be empty. It resamples on
    every evaluation, so the result must be materialized if it is read more than once.
    """
    return derive(df.repartitionByRange(*keys, *order), _slice="spark_partition_id()")


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each slice in its own partition. A window's hash shuffle would co-locate some slices."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")


def _slice_window(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {quote_all(keys)}, _slice ORDER BY {quote_all(order)})"

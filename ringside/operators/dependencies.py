"""Level-wise discovery of approximate keys and functional dependencies, as in TANE (Huhtala, 1999).

A column set partitions the rows into *equivalence classes* of equal values. The first pass counts
the classes of increasingly large sets and stops at keys. The second counts violations for the
dependencies that those counts do not already prune. Only one number per column set is collected.

Adding a column can only split a class. Columns are therefore ordered by descending cardinality, and
a class of moderate size is shuffled just once, into a materialized *block*. The block is reused for
every column set that has the block's own set, its *anchor*, as a prefix. A *skewed* (``crowded``)
class is split by the next column before it is materialized, and is itself counted by an
aggregation. Both paths count every row.

The lattice doubles with every column, so choose about a dozen columns at a time.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ringside.functions.classes import encode, drop_singleton_classes, count_violations
from ringside.functions.sql import quote
from ringside.operators.columns import derive, require_columns, aggregate_by
from ringside.session import limit_arrow_batch_size
from ringside.workspace import materialize, get_shuffle_partitions

KEY = "*"

# Target rows per block. Larger classes are treated as skewed. Does not affect results.
BLOCK_ROWS = 20_000

# Skew is detected from a sample that holds about this many rows of the smallest skewed class.
_SAMPLED_ROWS = 32

_SCHEMA = "determinant string, dependent string, n_violations bigint, n_rows bigint"
_COUNTS_SCHEMA = "pair bigint, n bigint"

# A column set is a bit mask, and a class is identified by the hash of its values.
_CLASS_KEYS = ["mask", "class"]

# (determinant mask, dependent bit). The bit is 0 for a key.
_Pair = tuple[int, int]


def column_dependencies(
    df: DataFrame, columns: Sequence[str], max_violation_rate: float = 0.0
) -> DataFrame:
    """Find the minimal column sets that determine another column or identify a row (``KEY``).

    ``n_violations`` is the minimum number of rows to remove for the dependency to hold exactly, and
    is at most ``max_violation_rate * n_rows``. ``determinant`` lists its columns in the given order.
    Nulls compare equal, duplicate rows are counted, and an empty DataFrame has no dependencies.
    """
    if len(set(columns)) != len(columns) or not 0 < len(columns) < 64:
        raise ValueError("Name between 1 and 63 different columns")
    limit_arrow_batch_size(df.sparkSession)
    rows, n_rows, column_bits = _hash_columns(require_columns(df, columns), columns)
    classes = _EquivalenceClasses(rows, n_rows)
    max_violations = math.floor(Fraction(str(max_violation_rate)) * n_rows)
    duplicate_counts = _search_keys(classes, max_violations) if n_rows else {}

    dependencies = {
        (mask, 0): count
        for mask, count in duplicate_counts.items()
        if count <= max_violations
    }
    for _, masks in groupby(duplicate_counts, int.bit_count):
        candidates = [
            (mask, bit)
            for mask in masks
            for bit in classes.bits
            if not mask & bit
            and not any((subset, bit) in dependencies for subset in _subsets(mask))
            and _violations_lower_bound(duplicate_counts, mask, bit) <= max_violations
        ]
        dependencies |= _count_violations(classes, max_violations, candidates)

    def format_columns(mask: int) -> str:
        return ",".join(name for name in columns if mask & column_bits[name]) or KEY

    records = [
        (format_columns(mask), format_columns(bit), count, n_rows)
        for (mask, bit), count in dependencies.items()
    ]
    return df.sparkSession.createDataFrame(records, _SCHEMA)


def _hash_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int, dict[str, int]]:
    """Return the materialized value hashes, the row count and the bit assigned to each column."""
    hashes = (
        f"xxhash64({n}, {value} IS NULL, {value}) AS _{n}"
        for n, value in enumerate(map(quote, columns))
    )
    rows = materialize(df.selectExpr(*hashes), "hashes")
    estimates = (
        f"hll_sketch_estimate(hll_sketch_agg({name}))" for name in rows.columns
    )
    n_rows, *cardinalities = rows.selectExpr("count(*)", *estimates).first()
    order = sorted(range(len(columns)), key=lambda n: -cardinalities[n])
    rows = rows.selectExpr(
        *(f"_{n} AS value_{1 << rank}" for rank, n in enumerate(order))
    )
    return rows, n_rows, {columns[n]: 1 << rank for rank, n in enumerate(order)}


class _EquivalenceClasses:
    """Equivalence classes of the visited column sets. Each is skewed or contained in one block."""

    def __init__(self, rows: DataFrame, n_rows: int):
        self.rows = rows
        self.bits = [1 << n for n in range(len(rows.columns))]
        self.crowded_masks: set[int] = set()
        self._n_blocks = math.ceil(n_rows / BLOCK_ROWS)
        fraction = min(_SAMPLED_ROWS / BLOCK_ROWS, 1.0)
        # All column sets share one sample, so the parents of a skewed class are always skewed too.
        self._sample = materialize(rows.sample(fraction, 0), "sample")
        self._crowd = fraction * BLOCK_ROWS
        self._crowded: dict[int, DataFrame] = {}
        self._blocks: list[DataFrame] = []

    def visit(self, level: list[int]) -> None:
        """Materialize the classes that first fit in a block at this level of equal-sized column sets."""
        anchors = [
            m for m in level if m in self.bits or _parent_mask(m) in self.crowded_masks
        ]
        if not anchors:
            return
        sampled = _with_class_ids(
            _replicate_rows(self._sample, mask=anchors), self.bits
        )
        skewed = aggregate_by(sampled, _CLASS_KEYS, n="count(*)").filter(
            f"n > {self._crowd}"
        )
        skewed = self._crowded[anchors[0].bit_count()] = materialize(
            skewed.drop("n"), "crowded"
        )
        self.crowded_masks.update(
            mask for (mask,) in skewed.select("mask").distinct().collect()
        )

        if anchors[0] in self.bits:
            rows = _replicate_rows(self.rows, mask=anchors)
        else:
            rows = derive(
                self.crowded_rows([*map(_parent_mask, anchors)], child=anchors),
                mask="child",
            )
        non_skewed = _with_class_ids(rows, self.bits).join(
            skewed.hint("broadcast"), _CLASS_KEYS, "left_anti"
        )
        bucketed = non_skewed.selectExpr(
            "mask", f"pmod(class, {self._n_blocks}) AS n", *self.rows.columns
        )
        self._blocks.append(materialize(_pack_blocks(bucketed), "blocks"))

    def crowded_rows(
        self, masks: Sequence[int], **extra_columns: Sequence[int]
    ) -> DataFrame:
        """Return each row once per ``mask`` in which its class is skewed. Masks must share a level."""
        skewed = self._crowded[masks[0].bit_count()].hint("broadcast")
        rows = _with_class_ids(
            _replicate_rows(self.rows, mask=masks, **extra_columns), self.bits
        )
        return rows.join(skewed, _CLASS_KEYS, "left_semi")

    def blocks(self) -> DataFrame:
        """Return the ``anchor`` and ``codes`` of every block."""
        return reduce(DataFrame.union, self._blocks)


def _search_keys(classes: _EquivalenceClasses, max_violations: int) -> dict[int, int]:
    """Count duplicates (rows beyond one per class) for each column set that contains no smaller key."""
    duplicate_counts, level, bits = {}, classes.bits, classes.bits
    while level:
        classes.visit(level)
        counts = _count_in_blocks(classes.blocks(), [(mask, 0) for mask in level])
        duplicate_counts |= {mask: counts[mask, 0] for mask in level}
        if skewed_masks := sorted(classes.crowded_masks.intersection(level)):
            class_duplicates = aggregate_by(
                classes.crowded_rows(skewed_masks), _CLASS_KEYS, further="count(*) - 1"
            )
            for mask, n_duplicates in (
                class_duplicates.groupBy("mask").sum("further").collect()
            ):
                duplicate_counts[mask] += n_duplicates
        non_keys = {mask for mask in level if duplicate_counts[mask] > max_violations}
        supersets = {mask | bit for mask in non_keys for bit in bits if not mask & bit}
        level = sorted(
            m for m in supersets if all(m ^ bit in non_keys for bit in bits if m & bit)
        )
    return duplicate_counts


def _violations_lower_bound(
    duplicate_counts: dict[int, int], mask: int, bit: int
) -> int:
    """Return a lower bound: each class the dependent adds to the determinant's implies a violation."""
    return duplicate_counts[mask] - min(
        duplicate_counts[m] for m in _subsets(mask | bit) if m in duplicate_counts
    )


def _count_violations(
    classes: _EquivalenceClasses, max_violations: int, pairs: list[_Pair]
) -> dict[_Pair, int]:
    """Return exact violation counts for the pairs that have at most ``max_violations``."""
    counts = _count_in_blocks(classes.blocks(), pairs)
    unresolved = [
        p
        for p in pairs
        if p[0] in classes.crowded_masks and counts[p] <= max_violations
    ]
    # Prune with per-batch violations, which are a lower bound on the total and need no row shuffle.
    counts |= {
        p: n
        for p, n in _count_in_batches(classes.rows, unresolved).items()
        if n > max_violations
    }
    for pair, n in _count_in_skewed_classes(
        classes, [p for p in unresolved if counts[p] <= max_violations]
    ).items():
        counts[pair] += n
    return {pair: count for pair, count in counts.items() if count <= max_violations}


def _pack_blocks(bucketed: DataFrame) -> DataFrame:
    """Serialize one block per ``mask`` and bucket ``n``. Drop singletons, which have no violations."""
    schema = pa.schema({"anchor": pa.int64(), "codes": pa.binary()})

    def serialize_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        anchor, buffer = key[0].as_py(), io.BytesIO()
        codes = drop_singleton_classes(
            encode(column.combine_chunks() for column in rows.columns[2:]), anchor
        )
        np.save(buffer, codes)
        return pa.table(
            [[anchor], [buffer.getvalue()]] if codes.size else [[], []], schema=schema
        )

    bucketed = bucketed.repartition(
        get_shuffle_partitions(bucketed.sparkSession), "mask", "n"
    )
    return bucketed.groupBy("mask", "n").applyInArrow(
        serialize_block, "anchor bigint, codes binary"
    )


def _count_in_blocks(blocks: DataFrame, pairs: list[_Pair]) -> dict[_Pair, int]:
    """Count the violations in all non-skewed classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for anchor, serialized in zip(batch["anchor"].to_pylist(), batch["codes"]):
                codes = np.load(io.BytesIO(serialized.as_py()))
                for n, (mask, bit) in enumerate(pairs):
                    if mask % (1 << anchor.bit_length()) == anchor:
                        totals[n] += count_violations(codes, mask, bit)
        yield pa.record_batch({"pair": np.arange(len(pairs)), "n": totals})

    return _collect_totals(blocks.mapInArrow(count_partition, _COUNTS_SCHEMA), pairs)


def _count_in_batches(rows: DataFrame, pairs: list[_Pair]) -> dict[_Pair, int]:
    """Count the violations within each Arrow batch, giving a lower bound on the total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in (encode(batch.columns) for batch in batches):
            counts = [count_violations(codes, *pair) for pair in pairs]
            yield pa.record_batch({"pair": np.arange(len(pairs)), "n": counts})

    return _collect_totals(rows.mapInArrow(count_partition, _COUNTS_SCHEMA), pairs)


def _count_in_skewed_classes(
    classes: _EquivalenceClasses, pairs: list[_Pair]
) -> dict[_Pair, int]:
    """Count the rows in each skewed class that differ from its most frequent dependent value."""
    if not pairs:
        return {}
    masks, dependents = zip(*pairs)
    value_expr = f"CASE bit {' '.join(f'WHEN {bit} THEN value_{bit}' for bit in classes.bits)} END"
    dependent_values = derive(
        classes.crowded_rows(masks, bit=dependents, pair=range(len(pairs))),
        value=value_expr,
    )
    value_counts = aggregate_by(
        dependent_values, ["pair", "class", "value"], n="count(*)"
    )
    return _collect_totals(
        aggregate_by(value_counts, ["pair", "class"], n="sum(n) - max(n)"), pairs
    )


def _collect_totals(counts: DataFrame, pairs: list[_Pair]) -> dict[_Pair, int]:
    sums = dict(counts.groupBy("pair").sum("n").collect()) if pairs else {}
    return {pair: sums.get(n, 0) for n, pair in enumerate(pairs)}


def _replicate_rows(rows: DataFrame, **column_values: Sequence[int]) -> DataFrame:
    """Replicate each row once per tuple of the zipped lists, adding the tuple's values as columns."""
    structs = ", ".join(
        f"struct({_bigint_literals(values)})" for values in zip(*column_values.values())
    )
    return rows.selectExpr(
        "*", f"inline(array({structs})) AS ({', '.join(column_values)})"
    )


def _with_class_ids(rows: DataFrame, bits: list[int]) -> DataFrame:
    """Add ``class``, the row's equivalence class ID for the columns in its ``mask``."""
    class_expr = " ^ ".join(f"IF(mask & {bit} = 0, 0L, value_{bit})" for bit in bits)
    return derive(rows, **{"class": class_expr})


def _parent_mask(mask: int) -> int:
    """Return the mask without its last column (the highest set bit)."""
    return mask ^ 1 << mask.bit_length() - 1


def _subsets(mask: int) -> Iterable[int]:
    """Yield every non-empty subset of the mask, including the mask itself."""
    subset = mask
    while subset:
        yield subset
        subset = (subset - 1) & mask


def _bigint_literals(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number}L" for number in numbers)

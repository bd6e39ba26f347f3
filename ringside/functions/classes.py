"""Count equivalence classes of rows within a single task's block of a table.

A block is a matrix with one row of *codes* per column: that column's values, dictionary-encoded
from 0. Column sets are represented as bitmasks.
"""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode(columns: Iterable[pa.Array]) -> np.ndarray:
    """Dictionary-encode null-free columns, using the narrowest dtype that fits the codes."""
    codes = np.stack(
        [column.dictionary_encode().indices.to_numpy() for column in columns]
    )
    return codes.astype(np.min_scalar_type(codes.max()))


def drop_singleton_classes(codes: np.ndarray, mask: int) -> np.ndarray:
    """Drop the table rows that are unique on the columns in ``mask``."""
    _, class_ids, sizes = np.unique(
        _compute_class_ids(codes, mask), return_inverse=True, return_counts=True
    )
    return codes.compress(sizes[class_ids] > 1, axis=1)


def count_violations(codes: np.ndarray, lhs_mask: int, rhs_bit: int) -> int:
    """Count the fewest rows to remove for the functional dependency ``lhs -> rhs`` to hold.

    If ``rhs_bit`` is 0, count the fewest rows to remove for ``lhs_mask`` to be a unique key.
    """
    if not rhs_bit:
        return codes.shape[1] - len(
            _run_starts(np.sort(_compute_class_ids(codes, lhs_mask)))
        )
    rhs_codes = codes[rhs_bit.bit_length() - 1]
    radix = int(rhs_codes.max()) + 1
    pair_ids = np.sort(_refine_classes(_compute_class_ids(codes, lhs_mask), rhs_codes))
    starts = _run_starts(pair_ids)
    sizes = np.diff(starts, append=len(pair_ids))
    return len(pair_ids) - int(
        np.maximum.reduceat(sizes, _run_starts(pair_ids[starts] // radix)).sum()
    )


def _compute_class_ids(codes: np.ndarray, mask: int) -> np.ndarray:
    class_ids = np.zeros(codes.shape[1], np.int64)
    for i, column_codes in enumerate(codes):
        if mask >> i & 1:
            class_ids = _refine_classes(class_ids, column_codes)
    return class_ids


def _refine_classes(class_ids: np.ndarray, column_codes: np.ndarray) -> np.ndarray:
    """Append the codes as a mixed-radix digit, renumbering the IDs first if they would overflow."""
    radix = int(column_codes.max()) + 1
    if (int(class_ids.max()) + 1) * radix >= 1 << 63:
        class_ids = np.unique(class_ids, return_inverse=True)[1]
    return class_ids * radix + column_codes


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))

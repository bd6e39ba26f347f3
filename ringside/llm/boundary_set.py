"""A compressed set of text offsets, laid out like a Roaring bitmap (Lemire et al., 2016).

Offsets are partitioned into chunks of 65,536. Each non-empty chunk uses the smallest of three
container types, so a set never needs much more than one bit per character of its text.
"""

from bisect import bisect_right
from collections.abc import Iterable

import numpy as np

from ringside.llm.texts import find_runs

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores a sparse chunk as a sorted array of 16-bit values."""

    def __init__(self, flags: np.ndarray):
        self.members = np.flatnonzero(flags).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class BitmapContainer:
    """Stores a dense chunk as a bitmap of 1,024 64-bit words."""

    def __init__(self, flags: np.ndarray):
        padded = np.pad(flags, (0, CHUNK_SIZE - len(flags)))
        self.words = np.packbits(padded, bitorder="little").view("<u8")

    def select(self, rank: int) -> int:
        word_idx, rank = _locate(np.bitwise_count(self.words), rank)
        word = int(self.words[word_idx])
        for _ in range(rank):
            word &= word - 1
        return 64 * word_idx + (word & -word).bit_length() - 1


class RunContainer:
    """Stores a run-length encoded chunk as each run's start and its length minus one."""

    def __init__(self, flags: np.ndarray):
        starts, lengths = find_runs(flags)
        self.starts = starts.astype(np.uint16)
        self.further = (lengths - 1).astype(np.uint16)

    def select(self, rank: int) -> int:
        run_idx, rank = _locate(self.further.astype(np.int64) + 1, rank)
        return int(self.starts[run_idx]) + rank


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """A set of offsets built from boolean flags, given in chunks of ``CHUNK_SIZE`` from offset 0.

    ``cardinalities[i]`` is the member count before container ``i``. The last entry is the total.
    """

    def __init__(self, chunks: Iterable[np.ndarray]):
        self.keys: list[int] = []
        self.containers: list[Container] = []
        self.cardinalities = [0]
        for key, flags in enumerate(chunks):
            if cardinality := np.count_nonzero(flags):
                self.keys.append(key)
                self.containers.append(_smallest_container(flags, cardinality))
                self.cardinalities.append(self.cardinalities[-1] + int(cardinality))

    def __len__(self) -> int:
        return self.cardinalities[-1]

    def select(self, rank: int) -> int:
        """Return the offset at the zero-based ``rank`` in ascending order."""
        if not 0 <= rank < len(self):
            raise IndexError(f"A set of {len(self)} offsets has none of rank {rank}")
        idx = bisect_right(self.cardinalities, rank) - 1
        low_bits = self.containers[idx].select(rank - self.cardinalities[idx])
        return self.keys[idx] * CHUNK_SIZE + low_bits


def _smallest_container(flags: np.ndarray, cardinality: int) -> Container:
    n_runs = cardinality - np.count_nonzero(flags[1:] & flags[:-1])
    sizes = {
        ArrayContainer: 2 * cardinality,
        BitmapContainer: CHUNK_SIZE // 8,
        RunContainer: 4 * n_runs,
    }
    return min(sizes, key=sizes.get)(flags)


def _locate(counts: np.ndarray, rank: int) -> tuple[int, int]:
    """Given group sizes, return the index of the group containing ``rank`` and the rank within it."""
    cumulative_counts = counts.cumsum(dtype=np.int64)
    idx = int(cumulative_counts.searchsorted(rank, side="right"))
    return idx, rank - int(cumulative_counts[idx] - counts[idx])

"""Document fingerprints from polynomial prefix hashes (Karp and Rabin, 1987).

The hash of a span is a polynomial with its code points as coefficients, modulo a prime. Any span's
hash can be derived from two prefix hashes, so spans are compared in constant time, and a binary
search finds the longest common extension of two texts from any pair of offsets.

Three bases give 96 bits, which rules out accidental collisions in any corpus but not adversarial
ones. A task holds 12 bytes per character of the texts it is comparing, and no shuffle is required.
Rows are processed independently, so duplicate rows get identical results.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from ringside.functions.sql import quote
from ringside.llm.rows import with_struct_fields
from ringside.llm.texts import code_points, map_arrays, whole_text

# The largest prime below 2^32, and the first digits of pi, e and the golden ratio as bases.
PRIME = 4_294_967_291
BASES = (3_141_592_653, 2_718_281_828, 1_618_033_988)

# Number of terms that can be summed in 64 bits before a modular reduction is needed.
_BLOCK = 1 << 11
_BLOCKS_AT_ONCE = 8

_MATCH_SCHEMA = "struct<fingerprint: string, same_start: bigint, same_end: bigint, likeness: double>"


class PrefixHashes:
    """Prefix hashes over a batch of concatenated texts. The texts themselves are not stored.

    Each prefix hash is stored in two parts: one for its full blocks and one for the remainder.
    Methods take and return one value per text; hash arrays have one row per base.
    """

    def __init__(self, texts: Sequence[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self._starts = self.lengths.cumsum() - self.lengths
        joined = "".join(texts)
        n_blocks = len(joined) // _BLOCK + 1
        powers = _powers(1, _BLOCK)[:, None]
        self._within = np.zeros((len(BASES), n_blocks, _BLOCK + 1), np.uint32)
        for start in range(0, n_blocks, _BLOCKS_AT_ONCE):
            end = min(start + _BLOCKS_AT_ONCE, n_blocks)
            chunk = joined[start * _BLOCK : end * _BLOCK].ljust((end - start) * _BLOCK)
            # Add one so that a leading or trailing NUL still affects the hash.
            sums = ((code_points(chunk) + 1).reshape(-1, _BLOCK) * powers).cumsum(
                axis=2
            )
            self._within[:, start:end, 1:] = sums - sums // PRIME * PRIME
        self._raising = _powers(_BLOCK, n_blocks)
        self._lowering = _powers(-_BLOCK, n_blocks), _powers(-1, _BLOCK)
        block_hashes = self._within[:, :, -1] * self._raising % PRIME
        self._before = (block_hashes.cumsum(axis=1) - block_hashes) % PRIME

    def span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of a span in each text."""
        start = self._starts + start
        shifted_hash = (
            self._prefix(start + length) + PRIME - self._prefix(start)
        ) % PRIME
        block_inverses, offset_inverses = self._lowering
        return (
            shifted_hash
            * block_inverses[:, start // _BLOCK]
            % PRIME
            * offset_inverses[:, start % _BLOCK]
            % PRIME
        )

    def fingerprints(self) -> pa.Array:
        """Return each text's length and full hash, encoded as 32 hex digits."""
        fields = np.vstack([self.lengths.astype(np.uint64), self.span(0, self.lengths)])
        return pa.array(
            [row.tobytes().hex() for row in fields.T.astype(">u4")], pa.string()
        )

    def _prefix(self, end: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(end, _BLOCK)
        tail_hash = self._within[:, block, offset] * self._raising[:, block]
        return (self._before[:, block] + tail_hash) % PRIME


def fingerprint_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``fingerprint`` of each full text. Null and empty texts get an all-zero fingerprint."""
    return compare_texts(docs, [], text_col)


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint`` and a ``<name>_match`` struct for each of ``other_cols``.

    The struct holds the other text's ``fingerprint``, the lengths in code points of the common
    prefix (``same_start``) and non-overlapping common suffix (``same_end``), and a similarity score
    (``likeness``): their sum divided by the longer text's length. The score is 1 if and only if the
    texts are equal, treating null as empty. A single edited span is penalized only by its own
    length, but everything between two edits counts as different.
    """
    fields = {"fingerprint": "string"} | {
        f"{name}_match": _MATCH_SCHEMA for name in other_cols
    }

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts.to_pylist())
        matches = [
            _compare_pairs(hashes, PrefixHashes(other.to_pylist()))
            for other in other_texts
        ]
        return pa.StructArray.from_arrays(
            [hashes.fingerprints(), *matches], list(fields)
        )

    schema = ", ".join(f"{quote(name)} {dtype}" for name, dtype in fields.items())
    return with_struct_fields(
        df, map_arrays(compare_batch, schema, *map(whole_text, [text_col, *other_cols]))
    )


def spans_equal(
    text_col: str, start: Column, other_col: str, other_start: Column, length: Column
) -> Column:
    """Return whether two texts match for ``length`` code points from their zero-based offsets.

    The result is null if an offset or the length is null or negative, or a span is out of bounds.
    """

    def compare_spans(
        texts: pa.Array, other_texts: pa.Array, *span_args: pa.Array
    ) -> pa.Array:
        a = PrefixHashes(texts.to_pylist())
        b = PrefixHashes(other_texts.to_pylist())
        is_valid, (start_a, start_b, n) = _mask_out_of_bounds(a, b, *span_args)
        return pa.array(
            (a.span(start_a, n) == b.span(start_b, n)).all(axis=0), mask=~is_valid
        )

    return _map_text_pairs(
        compare_spans, "boolean", text_col, other_col, start, other_start, length
    )


def common_extension(
    text_col: str, start: Column, other_col: str, other_start: Column
) -> Column:
    """Return the length in code points of the longest common extension from two zero-based offsets.

    The result is null if an offset is null, negative or past the end of its text.
    """

    def compute_extension(
        texts: pa.Array, other_texts: pa.Array, *span_args: pa.Array
    ) -> pa.Array:
        a = PrefixHashes(texts.to_pylist())
        b = PrefixHashes(other_texts.to_pylist())
        is_valid, (start_a, start_b, _) = _mask_out_of_bounds(a, b, *span_args)
        max_length = np.minimum(a.lengths - start_a, b.lengths - start_b)
        return pa.array(
            _longest_match_length(
                lambda n: a.span(start_a, n) == b.span(start_b, n), max_length
            ),
            mask=~is_valid,
        )

    return _map_text_pairs(
        compute_extension, "bigint", text_col, other_col, start, other_start, lit(0)
    )


def _map_text_pairs(
    func: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    other_col: str,
    *span_args: Column,
) -> Column:
    non_null_args = (coalesce(arg.cast("bigint"), lit(-1)) for arg in span_args)
    return map_arrays(
        func, return_type, whole_text(text_col), whole_text(other_col), *non_null_args
    )


def _mask_out_of_bounds(
    a: PrefixHashes, b: PrefixHashes, *span_args: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of in-bounds rows, and the offsets and length with all other rows zeroed."""
    start_a, start_b, length = values = np.stack([arg.to_numpy() for arg in span_args])
    is_valid = (
        (values >= 0).all(axis=0)
        & (length <= a.lengths - start_a)
        & (length <= b.lengths - start_b)
    )
    return is_valid, values * is_valid


def _compare_pairs(a: PrefixHashes, b: PrefixHashes) -> pa.Array:
    min_len = np.minimum(a.lengths, b.lengths)
    max_len = np.maximum(a.lengths, b.lengths)
    prefix_len = _longest_match_length(lambda n: a.span(0, n) == b.span(0, n), min_len)
    suffix_len = _longest_match_length(
        lambda n: a.span(a.lengths - n, n) == b.span(b.lengths - n, n),
        min_len - prefix_len,
    )
    similarity = np.divide(
        prefix_len + suffix_len, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    names = ["fingerprint", "same_start", "same_end", "likeness"]
    return pa.StructArray.from_arrays(
        [b.fingerprints(), prefix_len, suffix_len, similarity], names
    )


def _longest_match_length(
    hashes_match: Callable[[np.ndarray], np.ndarray], high: np.ndarray
) -> np.ndarray:
    """Run a vectorized binary search for the longest length up to ``high`` where all hashes match."""
    low = np.zeros_like(high)
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = hashes_match(mid).all(axis=0)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _powers(step: int, count: int) -> np.ndarray:
    """Return ``count`` powers of each base modulo ``PRIME``, with exponents 0, ``step``, 2 * ``step``, etc."""
    table = np.ones((len(BASES), 1), np.uint64)
    while table.shape[1] < count:
        multiplier = np.array(
            [[pow(base, step * table.shape[1], PRIME)] for base in BASES], np.uint64
        )
        table = np.hstack([table, table * multiplier % PRIME])
    return table[:, :count]

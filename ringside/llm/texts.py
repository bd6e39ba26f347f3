"""Helpers for passing texts to Python UDFs in size-limited batches and hashing their words."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from ringside.functions.sql import quote

# Words are separated by ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_SIZE = 1 << 20
PASSAGE_CHARS = 1 << 18


def whole_text(text_col: str) -> Column:
    """Sanitize a text column: replace invalid UTF-8 and convert nulls to empty strings."""
    return expr(f"coalesce(make_valid_utf8({quote(text_col)}), '')")


def map_texts(
    func: Callable[[list[str]], pa.Array], text_col: str, return_type: str
) -> Column:
    """Apply a function to lists of texts in batches of about 1 MB. Nulls become empty strings."""
    return map_arrays(
        lambda texts: func(texts.to_pylist()), return_type, whole_text(text_col)
    )


def map_arrays(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply a function to one Arrow array per column, in batches of about 1 MB of text."""

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            texts = (
                array
                for array in arrays
                if array.type in (pa.string(), pa.large_string())
            )
            for row_slice in batch_slices(
                sum(pc.binary_length(array).to_numpy() for array in texts)
            ):
                yield func(*(array[row_slice] for array in arrays))

    return apply(*columns)


def batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Slice rows into batches totalling about ``_BATCH_SIZE``. An oversized row ends its batch."""
    batch_ids = (sizes.cumsum(dtype=np.int64) - sizes) // _BATCH_SIZE
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_passages(text: str) -> Iterator[str]:
    """Split a text every ``PASSAGE_CHARS`` characters to limit memory usage."""
    return (
        text[start : start + PASSAGE_CHARS]
        for start in range(0, len(text), PASSAGE_CHARS)
    )


def split_passages_on_whitespace(text: str) -> Iterator[str]:
    """Split like ``split_passages``, but extend each passage through the next whitespace character.

    An empty text yields one empty passage.
    """
    start, space_pattern = 0, re.compile(SPACE)
    while match := space_pattern.search(text, start + PASSAGE_CHARS):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of uint64 values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of True values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2] - edges[::2]


class Words(NamedTuple):
    """Word offsets, lengths and hashes. Each ``hashes`` row has the word hash, then stem hashes."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


class WordHasher:
    """Hashes the words of a single text incrementally, one passage at a time.

    The text must end with a non-word character. Each hash is a sum over code points and their
    positions, so a word that spans passages is carried over as partial sums. Passage boundaries
    never affect a hash, regardless of word length.
    """

    def __init__(self, stem_lengths: Sequence[int] = ()):
        self._limits = np.array([1 << 40, *stem_lengths])
        self._offset = 0
        self._open: Words | None = None

    def read(self, chars: np.ndarray, in_word: np.ndarray) -> Words:
        """Return the words that end in the next passage, given its code points and word mask."""
        (starts, lengths), partial_word = find_runs(in_word), self._open
        if partial_word and not in_word[0]:
            starts = np.append(0, starts)
            lengths = np.append(0, lengths)
        prior_lengths = np.zeros_like(starts)
        prior_lengths[:1] = partial_word.lengths if partial_word else 0

        word_offsets = lengths.cumsum() - lengths
        positions = np.arange(lengths.sum()) + (
            1 + prior_lengths - word_offsets
        ).repeat(lengths)
        sums = np.zeros(len(positions) + 1, np.uint64)
        mix64((chars[in_word] | positions << 21).view(np.uint64)).cumsum(out=sums[1:])
        n_hashed = np.minimum(
            np.maximum(self._limits - prior_lengths[:, None], 0), lengths[:, None]
        )
        hashes = sums[word_offsets[:, None] + n_hashed] - sums[word_offsets, None]
        if partial_word:
            hashes[:1] += partial_word.hashes

        words = Words(
            starts + self._offset - prior_lengths, lengths + prior_lengths, hashes
        )
        self._offset += len(chars)
        self._open = Words(*(field[-1:] for field in words)) if in_word[-1] else None
        return Words(*(field[:-1] for field in words)) if self._open else words

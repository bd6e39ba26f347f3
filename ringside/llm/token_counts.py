"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer needs hundreds of bytes of memory per character, so very long texts are encoded in
overlapping chunks. Tokens near a chunk's edges may be wrong. However, a tokenizer never merges
characters across a *boundary*, and the tokens after a boundary do not depend on the text before it.
So if a chunk is correct up to a boundary it shares with the next chunk, the next chunk is correct
from there on. The overlap is doubled until it contains such a boundary or the text ends.

Texts that fit in one chunk need no splicing. If the tokenizer's boundaries can be detected from the
text alone, these texts are split into segments there, and each task encodes a distinct segment only
once.
"""

import os
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ringside.llm.rows import with_struct_fields
from ringside.llm.texts import map_texts

# Splitting a text can shift this many nearby boundaries, e.g. when "we'll" is split after "we'l".
_UNSTABLE_BOUNDARIES = 2

# Limits for the per-task segment cache: max entries and max bytes per segment (about 100 MB total).
_KNOWN_STRETCHES = 1 << 20
_KNOWN_BYTES = 40


class Encoding(NamedTuple):
    """Token ids, their (start, end) offsets, and a boundary flag for each adjacent token pair."""

    ids: list[int]
    offsets: list[tuple[int, int]]
    apart: np.ndarray


class JsonTokenizer:
    """Wraps a ``tokenizers`` JSON file. Boundaries are the pre-tokenizer's split points."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        # Post-processing would only trim the offsets, as no special tokens are added.
        self.library.post_processor = None
        added_tokens = self.library.get_added_tokens_decoder().values()
        self.reach = max((len(token.content) for token in added_tokens), default=0)

    def count(self, texts: list[str]) -> list[int]:
        return list(
            map(len, self.library.encode_batch_fast(texts, add_special_tokens=False))
        )

    def parts_before_spaces(self) -> bool:
        """Return whether a visible character followed by a space always marks a boundary.

        This holds if the text is split only by the byte-level regex: no match contains a space
        after a visible character, there is no lookbehind, and lookahead only follows whitespace.
        Special tokens must also not contain or strip whitespace.
        """
        pre_tokenizer = self.library.pre_tokenizer
        added_tokens = self.library.get_added_tokens_decoder()
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.library.normalizer is None
            and not any(
                t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
            )
        )

    def encode(self, text: str) -> Encoding:
        tokens = self.library.encode(text, add_special_tokens=False)
        return Encoding(tokens.ids, tokens.offsets, np.diff(tokens.word_ids) != 0)


class PieceTokenizer:
    """Wraps a SentencePiece model. Boundaries precede the spaces that no piece can span."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        pieces = list(map(self.library.id_to_piece, range(self.library.vocab_size())))
        self.before_space = {
            a for piece in pieces for a, b in pairwise(piece) if b == "▁"
        }
        self.reach = max(map(len, pieces))

    def count(self, texts: list[str]) -> list[int]:
        return [len(self.library.encode(text)) for text in texts]

    def parts_before_spaces(self) -> bool:
        """Return False, since the model may add a dummy prefix space to each segment."""
        return False

    def encode(self, text: str) -> Encoding:
        tokens = self.library.encode_as_offset_mapping(text)
        pairs = pairwise(tokens["pieces"])
        is_boundary = (b[0] == "▁" and a[-1] not in self.before_space for a, b in pairs)
        return Encoding(
            tokens["ids"], tokens["offsets"], np.fromiter(is_boundary, bool)
        )


def load_tokenizer(path: str) -> JsonTokenizer | PieceTokenizer:
    """Load a ``.model`` file with ``sentencepiece`` and any other file with ``tokenizers``."""
    return PieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 1 << 15,
    overlap_chars: int = 256,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, the count the tokenizer library would produce for the full text.

    No special tokens are added, and there is no padding or truncation. Special token strings in the
    text get the library's default handling. Null and empty texts have zero tokens, and duplicate
    rows each get the same count. ``chunk_chars`` and ``overlap_chars`` only affect memory and
    speed. The tokenizer is loaded on the driver and serialized with the tasks.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    tokenizer = load_tokenizer(tokenizer_path)
    count_short = (
        SegmentTokenCounter(tokenizer)
        if tokenizer.parts_before_spaces()
        else tokenizer.count
    )

    def count_batch(texts: list[str]) -> pa.Array:
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        counts = count_short(
            [text if len(text) <= chunk_chars else "" for text in texts]
        )
        for i, text in enumerate(texts):
            if len(text) > chunk_chars:
                counts[i] = count_in_chunks(tokenizer, text, chunk_chars, overlap_chars)
        return pa.array(counts, pa.int64())

    return with_struct_fields(
        docs, struct(map_texts(count_batch, text_col, "bigint").alias("n_tokens"))
    )


class SegmentTokenCounter:
    """Counts tokens by summing cached segment counts. Requires ``parts_before_spaces`` to hold."""

    def __init__(self, tokenizer: JsonTokenizer):
        self._tokenizer, self._known = tokenizer, {}

    def __call__(self, texts: list[str]) -> np.ndarray:
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = _spaces_after_visible(
            np.frombuffer(b"  " + data + b" ", np.uint8)
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(segment_offsets) - 1, buffers
        )
        segments = segments.dictionary_encode()
        counts = self._look_up(segments.dictionary.to_numpy(zero_copy_only=False))
        running_counts = np.append(0, counts[segments.indices.to_numpy()].cumsum())
        return np.diff(running_counts[segment_offsets.searchsorted(text_offsets)])

    def _look_up(self, segments: np.ndarray) -> np.ndarray:
        counts = np.fromiter(map(self._known.get, segments, repeat(-1)), np.int64)
        misses = segments[counts < 0]
        counts[counts < 0] = new_counts = self._tokenizer.count(
            [segment.decode() for segment in misses]
        )
        if len(self._known) + len(misses) > _KNOWN_STRETCHES:
            self._known.clear()
        self._known.update(
            pair for pair in zip(misses, new_counts) if len(pair[0]) <= _KNOWN_BYTES
        )
        return counts


def _spaces_after_visible(data: np.ndarray) -> np.ndarray:
    """Flag spaces that follow a known visible character, starting at the third UTF-8 byte.

    Known visible characters are printable ASCII and U+00C0 to U+07FF (accented Latin to Arabic).
    """
    lead, prev, byte = data[:-2], data[1:-1], data[2:]
    return (byte == 0x20) & (
        (prev > 0x20) & (prev < 0x7F) | (lead >= 0xC3) & (lead <= 0xDF)
    )


def count_in_chunks(
    tokenizer: JsonTokenizer | PieceTokenizer,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in one text, holding two encoded chunks at a time."""
    # ``total`` covers all tokens before index ``first`` of the left chunk.
    left = _Chunk(tokenizer, text, 0, chunk_chars)
    first = 0
    total = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _Chunk(
            tokenizer, text, max(left.end - overlap, left.start), left.end + chunk_chars
        )
        if boundary := _find_common_boundary(left, right, first):
            total += boundary[0] - first
            left = right
            first = boundary[1]
            overlap = overlap_chars
        else:
            left = _Chunk(tokenizer, text, left.start, left.end + overlap)
            overlap = 2 * overlap
    return total + len(left.ids) - first


class _Chunk:
    """An encoded slice of a text, with the boundaries that its edges cannot have shifted.

    ``seams`` holds the boundary offsets in the full text, and ``tokens`` holds the index of the
    token after each boundary.
    """

    def __init__(
        self, tokenizer: JsonTokenizer | PieceTokenizer, text: str, start: int, end: int
    ):
        self.start, self.end = start, min(end, len(text))
        self.ids, offsets, is_boundary = tokenizer.encode(text[start:end])
        starts, ends = start + np.array(offsets, int).reshape(-1, 2).T
        # A chunk edge may split a special token, invalidating tokens within ``reach`` characters.
        is_interior = (starts > start + tokenizer.reach) & (
            starts < self.end - tokenizer.reach
        )
        token_indices = 1 + np.flatnonzero(
            is_boundary & is_interior[1:] & (starts[1:] >= ends[:-1])
        )
        self.tokens = token_indices[_UNSTABLE_BOUNDARIES:-_UNSTABLE_BOUNDARIES]
        self.seams = starts[self.tokens]


def _find_common_boundary(
    left: _Chunk, right: _Chunk, first: int
) -> tuple[int, int] | None:
    """Find a shared boundary after which both chunks' tokens match up to the next shared one.

    Return its token index in each chunk, or None if there is none from left index ``first`` on.
    """
    _, left_indices, right_indices = np.intersect1d(
        left.seams, right.seams, return_indices=True
    )
    shared = zip(
        left.tokens[left_indices].tolist(), right.tokens[right_indices].tolist()
    )
    for (left_start, right_start), (left_end, right_end) in pairwise(shared):
        if (
            left_start >= first
            and left.ids[left_start:left_end] == right.ids[right_start:right_end]
        ):
            return left_start, right_start
    return None

"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each text starts as a sequence of characters. Adjacent pairs that form a vocabulary piece go into a
priority queue, ordered by piece score and then from left to right. The best pair is merged and the
new pairs it forms with its neighbours are enqueued, until the queue is empty.

A merge cannot span two characters that are never adjacent in any piece. Texts are split into
segments at these boundaries, and each distinct segment is merged once per batch. Every batch is
then validated against the SentencePiece library.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct
from sentencepiece import SentencePieceProcessor

from ringside.functions.sql import quote
from ringside.llm.rows import with_struct_fields
from ringside.llm.texts import code_points, batch_slices, map_texts

_CODE_POINTS = 0x110000
_NEIGHBOUR_BITS = 22

# Segments up to this length use the vectorized merge; longer ones each need a heap.
_SHORT = 64

_PART_CHARS = 1 << 16
_CONTEXT = 32
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Add ``token_ids`` for each full text and, optionally, the text ``decoded`` from them.

    Null or empty texts get only the requested BOS and EOS ids. The job fails if SentencePiece
    encodes any text differently, as it would with a unigram model or user-defined symbols.
    Score ties are broken by merging the leftmost pair first, and duplicate rows get the same ids.
    The model file is loaded in the calling process and serialized with the tasks.
    """
    processor = SentencePieceProcessor(model_file=model_path)
    vocabulary = MergeVocabulary(processor)
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos

    def encode_and_validate(chunks: list[str]) -> pa.ListArray:
        ids = vocabulary.encode(list(map(processor.normalize, chunks)))
        if not ids.equals(
            pa.array(processor.encode_as_numpy(chunks, num_threads=1), ids.type)
        ):
            raise ValueError(
                f"Merging by score does not reproduce the model {model_path}"
            )
        return ids

    def encode(texts: list[str]) -> pa.Array:
        chunks_by_text = [
            list(_split_long_text(text, processor, vocabulary)) for text in texts
        ]
        chunks = list(chain.from_iterable(chunks_by_text))
        encoded = [
            encode_and_validate(chunks[batch_slice])
            for batch_slice in batch_slices(np.array([*map(len, chunks)]))
        ]
        ids = _concat_with_special_tokens(
            pa.concat_arrays(encoded), [*map(len, chunks_by_text)], bos_ids, eos_ids
        )
        decoded = [_decode(processor, ids)] if with_decoded else []
        return pa.StructArray.from_arrays([ids, *decoded], list(fields))

    fields = {"token_ids": "array<int>"} | (
        {"decoded": "string"} if with_decoded else {}
    )
    return_type = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    return with_struct_fields(docs, map_texts(encode, text_col, return_type))


def decode_pieces(
    rows: DataFrame, model_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add the text ``decoded`` from each row's token ids.

    BOS and EOS ids, null ids and null arrays decode to an empty string. An out-of-vocabulary id
    fails the job, since it indicates the wrong model.
    """
    processor = SentencePieceProcessor(model_file=model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(batch.value_lengths().to_numpy()):
                yield _decode(processor, batch[batch_slice])

    ids = expr(
        f"array_compact(coalesce(CAST({quote(ids_col)} AS ARRAY<INT>), array()))"
    )
    return with_struct_fields(rows, struct(decode(ids).alias("decoded")))


def _decode(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    texts = (processor.decode(row.values.to_numpy()) if len(row) else "" for row in ids)
    return pa.array(texts, pa.string())


def _split_long_text(
    text: str, processor: SentencePieceProcessor, vocabulary: "MergeVocabulary"
) -> Iterator[str]:
    """Split a long text into chunks whose concatenated token ids match those of the full text.

    The normalizer prepends a space to every text, so a chunk can start right after a space. A split
    point is used only if it does not affect normalization and no piece can span it.
    """
    start = search_pos = 0
    while match := _SINGLE_SPACE.search(text, search_pos + _PART_CHARS):
        space_pos, search_pos = match.span()
        left = text[space_pos - _CONTEXT : space_pos]
        right = text[search_pos : search_pos + _CONTEXT]
        norm_left, norm_right, norm_joined = map(
            processor.normalize, (left, right, f"{left} {right}")
        )
        if (
            norm_left
            and norm_right
            and norm_left + norm_right == norm_joined
            and not vocabulary.may_join(norm_left[-1], norm_right[0])
        ):
            yield text[start:space_pos]
            start = search_pos
    yield text[start:]


def _concat_with_special_tokens(
    chunks: pa.ListArray, n_chunks: list[int], before: list[int], after: list[int]
) -> pa.ListArray:
    """Concatenate each text's encoded chunks, prepending ``before`` and appending ``after``."""
    offsets = chunks.offsets.to_numpy()[np.cumsum([0, *n_chunks])]
    positions = np.stack([offsets[:-1], offsets[1:]], axis=1).repeat(
        [len(before), len(after)], axis=1
    )
    values = np.insert(
        chunks.values.to_numpy(), positions.ravel(), (before + after) * len(n_chunks)
    )
    return _to_list_array(values, np.diff(offsets) + positions.shape[1])


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.r_[0, lengths.cumsum()], pa.array(values, pa.int32())
    )


class MergeVocabulary:
    """BPE merge tables for a SentencePiece model.

    A symbol is a piece id or, for an out-of-vocabulary character, its code point plus the
    vocabulary size.
    """

    def __init__(self, model: SentencePieceProcessor):
        self.size = model.vocab_size()
        self.unknown = model.unk_id()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i): i
            for i in range(self.size)
            if not any(f(i) for f in special_checks)
        }
        self.bytes = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        self.symbols = np.arange(self.size, self.size + _CODE_POINTS, dtype=np.int32)
        characters = [piece for piece in ids if len(piece) == 1]
        self.symbols[code_points("".join(characters))] = [
            ids[piece] for piece in characters
        ]
        symbols = {
            char: int(self.symbols[ord(char)]) for piece in ids for char in piece
        } | ids
        merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: ids[piece]
            for piece in ids
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        # Looking up an unmergeable pair returns -1, which indexes the trailing sentinel entry.
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.merged = np.array([*merges.values(), -1])
        self.scores = np.array(
            [*map(model.get_score, merges.values()), -np.inf], np.float32
        )
        self.by_pair = {
            pair: (-model.get_score(piece), piece) for pair, piece in merges.items()
        }

        bigrams = code_points(
            "".join(a + b for piece in ids for a, b in pairwise(piece))
        )
        self.neighbours = np.zeros(1 << _NEIGHBOUR_BITS, bool)
        self.neighbours[self._neighbour_slots(bigrams)[::2]] = True

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids of each normalized text."""
        codepoints = code_points("".join(texts))
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = ~self.neighbours.take(self._neighbour_slots(codepoints))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(4 * boundaries),
            pa.py_buffer(self.symbols.take(codepoints)),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        segments = segments.dictionary_encode()
        merged = self._merge(segments.dictionary).take(segments.indices)
        offsets = merged.offsets.to_numpy()[boundaries.searchsorted(text_offsets)]
        return self._spell_unknown(merged.values.to_numpy(), offsets)

    def may_join(self, left: str, right: str) -> bool:
        """Return whether the two characters might be adjacent within a piece."""
        return self.neighbours[self._neighbour_slots(code_points(left + right))].item()

    @staticmethod
    def _neighbour_slots(codepoints: np.ndarray) -> np.ndarray:
        """Hash each character bigram. Collisions are safe, as they only skip a possible split."""
        return (codepoints[:-1] * 0x10001F + codepoints[1:]) * 0x9E3779B1 >> (
            32 - _NEIGHBOUR_BITS
        )

    def _merge(self, segments: pa.Array) -> pa.ListArray:
        """Apply BPE merges to all segments, vectorizing over short segments of equal length.

        Symbols and merge candidates are stored in matrices with one row per segment. Each merge
        shortens a row by one, moving it into the matrix for the next shorter length.
        """
        lengths = pc.binary_length(segments).to_numpy() // 4
        symbols = np.frombuffer(segments.buffers()[2], np.int32, lengths.sum())
        starts = lengths.cumsum() - lengths
        result_indices = [np.flatnonzero(lengths > _SHORT)]
        long_segments = (
            symbols[starts[i] :][: lengths[i]].tolist() for i in result_indices[0]
        )
        results = [pa.array(map(self._merge_long, long_segments), pa.list_(pa.int32()))]

        max_length = lengths.max(initial=1, where=lengths <= _SHORT)
        indices, rows, candidates = np.empty(0, int), *np.empty(
            (2, 0, max_length + 1), int
        )
        for length in range(max_length, 0, -1):
            # Each row ends with a sentinel symbol that never merges.
            new_indices = np.flatnonzero(lengths == length)
            new_rows = np.c_[
                symbols[starts[new_indices, None] + np.arange(length)],
                np.full(len(new_indices), -1),
            ]
            indices = np.r_[indices, new_indices]
            rows = np.r_[rows, new_rows]
            candidates = np.r_[
                candidates, self._find(new_rows, np.roll(new_rows, -1, axis=1))
            ]

            pos = self.scores.take(candidates).argmax(axis=1)
            best = candidates[np.arange(len(pos)), pos]
            is_done = best < 0
            result_indices.append(indices[is_done])
            results.append(
                _to_list_array(
                    rows[is_done, :length].ravel(), np.full(is_done.sum(), length)
                )
            )

            keep_mask = ~is_done[:, None] & (np.arange(length + 1) != pos[:, None])
            rows = rows[keep_mask].reshape(-1, length)
            candidates = candidates[keep_mask].reshape(-1, length)
            indices = indices[~is_done]
            pos = pos[~is_done]
            row_idx = np.arange(len(rows))
            rows[row_idx, pos] = piece = self.merged[best[~is_done]]
            candidates[row_idx, pos - 1] = self._find(rows[row_idx, pos - 1], piece)
            candidates[row_idx, pos] = self._find(piece, rows[row_idx, pos + 1])
        return pa.concat_arrays(results).take(np.concatenate(result_indices).argsort())

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer((left << 32 | right).ravel()).reshape(left.shape)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one segment using a candidate heap and a linked list of symbols."""
        symbols.append(-1)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_candidate(pos: int) -> tuple[float, int, int] | None:
            left = symbols[pos]
            merge = left >= 0 and self.by_pair.get(left << 32 | symbols[next_pos[pos]])
            return (merge[0], pos, merge[1]) if merge else None

        heap = list(filter(None, map(get_candidate, range(len(symbols)))))
        heapq.heapify(heap)
        while heap:
            _, pos, piece = entry = heapq.heappop(heap)
            if entry == get_candidate(pos):
                right = next_pos[pos]
                symbols[pos], symbols[right] = piece, -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for candidate in filter(None, map(get_candidate, (prev_pos[pos], pos))):
                    heapq.heappush(heap, candidate)
        return [symbol for symbol in symbols if symbol >= 0]

    def _spell_unknown(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode unknown characters with byte fallback if available, else as one UNK id per run."""
        is_unknown = symbols >= self.size
        codepoints = symbols[is_unknown] - self.size
        widths = np.ones(len(symbols), int)
        if self.bytes[0] != self.unknown:
            widths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], codepoints, side="right"
            )
            fallback_ids = self.bytes[
                list(codepoints.tobytes().decode("utf-32-le").encode())
            ]
        else:
            follows_unknown = np.r_[False, is_unknown]
            follows_unknown[offsets] = False
            widths[is_unknown & follows_unknown[:-1]], fallback_ids = 0, self.unknown
        ids = symbols.repeat(widths)
        ids[ids >= self.size] = fallback_ids
        return _to_list_array(ids, np.diff(np.r_[0, widths.cumsum()][offsets]))

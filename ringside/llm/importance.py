"""Select documents similar to a target dataset using importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *gain* is the log ratio of its relative frequency
in the target to that in the corpus, and a document's *weight* is the mean gain of its n-grams.
Gumbel top-k sampling then selects documents without replacement, in proportion to the exponentials
of the weights. Gains, weights and noise are fixed-point integers scaled by 1000, so sums do not
depend on evaluation order.

N-gram extraction is vectorized with Arrow kernels, and only distinct n-grams are hashed. The corpus
is scanned twice, to count features and to compute weights. The sort handles only a few numeric
values per document.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, ln

from ringside.functions.sql import quote
from ringside.llm.rows import (
    apply_decisions,
    with_struct_fields,
    number_duplicates,
    row_key,
    seeded_draws,
)
from ringside.llm.texts import batch_slices, map_arrays, whole_text
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.sequences import with_position

# Every ASCII character other than digits and lowercase letters is a word separator.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SCALE = 1000
_WEIGHT_COLS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class Features:
    """Feature hashing settings for n-grams of ``shortest`` to ``longest`` words.

    Words are ASCII-lowercased and joined by a single space. An n-gram's bucket is the CRC-32 of its
    UTF-8 bytes modulo ``n_buckets``.
    """

    shortest: int = 1
    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self):
        if not 1 <= self.shortest <= self.longest or self.n_buckets < 1:
            raise ValueError(
                f"Features need a bucket and a range of positive lengths: {self}"
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Feature settings and the gain (target-to-corpus log ratio) of each hash bucket."""

    features: Features
    gains: np.ndarray


@dataclass(frozen=True)
class ResampleConfig:
    """Sample ``percent`` of the documents with at least ``min_words``, rounding the count down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError("A percentage lies between 0 and 100")


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit bucket gains from the feature counts of both DataFrames, including duplicate rows.

    Counts use add-one smoothing, so an empty DataFrame gives a uniform distribution. Only the
    per-bucket counts are collected to the driver.
    """
    corpus_counts, target_counts = (
        _bucket_counts(df, features, text_col) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(features, np.floor(_SCALE * np.log(ratios)).astype(np.int64))


def weigh_documents(
    docs: DataFrame, model: ImportanceModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean gain, rounded down).

    Texts with no features, such as null or empty texts, get weight 0. Long texts are not truncated.
    """

    def compute_weights(texts: pa.Array) -> pa.Array:
        words, n_words = _tokenize(texts)
        totals, n_features = np.zeros((2, len(texts)), np.int64)
        for buckets, counts in _ngram_buckets(words, n_words, model.features):
            starts = (counts.cumsum() - counts)[counts > 0]
            totals[counts > 0] += np.add.reduceat(model.gains.take(buckets), starts)
            n_features += counts
        weights = totals // n_features.clip(min=1)
        return pa.StructArray.from_arrays([n_words, n_features, weights], _WEIGHT_COLS)

    return_type = ", ".join(f"{name} bigint" for name in _WEIGHT_COLS)
    return with_struct_fields(
        docs, map_arrays(compute_weights, return_type, whole_text(text_col))
    )


def rank_documents(
    docs: DataFrame,
    model: ImportanceModel,
    config: ResampleConfig = ResampleConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_features``, ``weight``, ``score`` and ``rank`` of each input row.

    Sampled rows are ranked from 1 by descending score, with ties broken by ascending id, nulls
    last. All other rows have a null rank. The noise depends only on the seed and the id, so
    duplicate rows tie, but each is counted and ranked separately.
    """
    return _score_and_rank(docs, model, config, id_col, text_col).selectExpr(
        f"key.id AS {quote(id_col)}", "n_features", "weight", "score", "rank"
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    config: ResampleConfig = ResampleConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows sampled by ``rank_documents``, with ``weight``, ``score`` and ``rank``."""
    sampled_df = _score_and_rank(docs, model, config, id_col, text_col).filter(
        "rank IS NOT NULL"
    )
    return apply_decisions(
        docs, sampled_df.select("key", "weight", "score", "rank"), id_col
    )


def _score_and_rank(
    docs: DataFrame,
    model: ImportanceModel,
    config: ResampleConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    uniform = (seeded_draws(config.seed, id_col)[0] + 0.5) / 2.0**32
    gumbel_noise = floor(-_SCALE * ln(-ln(uniform))).alias("noise")
    keyed_df = docs.select(
        row_key(docs, id_col), gumbel_noise, docs[quote(text_col)].alias("text")
    )
    scored_df = weigh_documents(keyed_df, model).selectExpr(
        *("key", "n_features", "weight", "weight + noise AS score"),
        f"n_words >= {config.min_words} AS eligible",
    )
    scored_df = derive(number_duplicates(scored_df), falling="-score")
    n_sampled = scored_df.filter("eligible").count() * config.percent // 100
    ranked_df = with_position(scored_df, ["eligible"], ["falling", "key", "copy"])
    return derive(
        ranked_df,
        rank=f"bigint(IF(eligible AND position <= {n_sampled}, position, NULL))",
    )


def _bucket_counts(docs: DataFrame, features: Features, text_col: str) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for texts in (batch["text"] for batch in batches):
            for batch_slice in batch_slices(pc.binary_length(texts).to_numpy()):
                for buckets, _ in _ngram_buckets(
                    *_tokenize(texts[batch_slice]), features
                ):
                    counts += np.bincount(buckets, minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    texts_df = docs.select(whole_text(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "bucket long, n long")
    totals = aggregate_by(partial_counts_df, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of words as bytes, and the word count per text."""
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.binary()), _SEPARATORS
    )
    tokens = pc.list_flatten(token_lists)
    # A leading or trailing separator produces an empty token.
    is_word = pc.binary_length(tokens).to_numpy() > 0
    n_words = np.add.reduceat(
        is_word, token_lists.offsets.to_numpy()[:-1], dtype=np.int64
    )
    return pc.dictionary_encode(tokens).filter(is_word), n_words


def _ngram_buckets(
    words: pa.DictionaryArray, n_words: np.ndarray, features: Features
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the buckets in text order and the n-gram count per text.

    Each n-gram is encoded as a pair: the id of its (n-1)-gram prefix and the index of its last
    word. CRC-32 is computed incrementally, so n-gram strings are never materialized.
    """
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_ids = words.indices.to_numpy()
    ngram_ids = word_ids
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    for length in range(1, features.longest + 1):
        if length > 1:
            pairs = ngram_ids[:-1].astype(np.int64) << 32 | word_ids[length - 1 :]
            pairs = pc.dictionary_encode(pairs)
            prefixes, suffixes = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
            new_checksums = map(
                zlib.crc32, (b" " + vocabulary)[suffixes], checksums[prefixes].tolist()
            )
            ngram_ids = pairs.indices.to_numpy()
            checksums = np.fromiter(new_checksums, np.int64)
        if length >= features.shortest:
            # Exclude n-grams that cross a document boundary.
            in_bounds = (
                np.arange(len(ngram_ids)) + length
                <= n_words.cumsum().repeat(n_words)[: len(ngram_ids)]
            )
            buckets = (checksums % features.n_buckets).take(ngram_ids[in_bounds])
            yield buckets, (n_words - length + 1).clip(min=0)

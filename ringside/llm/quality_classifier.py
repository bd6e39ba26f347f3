"""A fastText-style quality classifier using learned subword embeddings (Joulin et al., 2017).

Words, word bigrams and within-word character n-grams are hashed to rows of an embedding table. A
document is represented by its mean embedding, which a softmax layer maps to class probabilities.
Both layers are trained by stochastic gradient descent on a bounded sample. Scoring requires no
shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from ringside.llm.rows import with_struct_fields
from ringside.llm.sampling import SampleLimits, labelled_sample
from ringside.llm.texts import WordHasher, code_points, map_texts, split_passages, mix64

SAMPLE_LIMITS = SampleLimits(max_rows=5_000, max_bytes=12 << 20)

_BUCKET_BITS = 18
_DIMENSIONS = 8
_MAX_NGRAM_LENGTH = 4

# Fibonacci hashing multiplier: the product's high bits depend on every input bit.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and the softmax layer's weights and bias for both classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample: SampleLimits = SAMPLE_LIMITS,
    steps: int = 20_000,
    learning_rate: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Train on a ``labelled_sample`` limited by ``sample``, using one document per step.

    Training is capped at 50 epochs for small samples. With no usable labels, the model scores every
    text 0.5. With labels from only one class, it favours that class for every text.
    """
    training_data = labelled_sample(
        docs, labels, label_col, sample, seed, id_col, text_col
    )
    return _run_gradient_descent(
        training_data, min(steps, 50 * len(training_data)), learning_rate, seed
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text only.

    Null or blank texts have no n-grams and are scored from the model's bias alone. Texts and words
    are never truncated. Identical texts get identical scores, regardless of nulls in other columns.
    """
    # A two-class softmax depends only on the logit difference, which is linear in the embeddings,
    # so tasks need just one scalar per bucket.
    bucket_logits = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    def compute_logit(text: str) -> float:
        total, count = 0.0, 0
        for buckets in _hash_features(text):
            total += bucket_logits.take(buckets).sum(dtype=np.float64)
            count += len(buckets)
        return total / max(count, 1) + bias

    def score(texts: list[str]) -> pa.Array:
        return pa.array(
            np.exp(-np.logaddexp(0, [-compute_logit(text) for text in texts]))
        )

    return with_struct_fields(
        docs, struct(map_texts(score, text_col, "double").alias("score"))
    )


def _hash_features(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all words, word bigrams and character n-grams for each passage."""
    hasher = WordHasher()
    last_word_hash = np.empty(0, np.uint64)
    overlap = " "
    for passage in split_passages(f"{text} "):
        # Overlap with the previous passage to capture n-grams that span the boundary.
        normalized = overlap[:-1] + _collapse_whitespace(overlap[-1] + passage)
        codepoints = code_points(normalized)
        n_overlap = len(overlap)
        overlap = normalized[1 - _MAX_NGRAM_LENGTH :]
        if len(codepoints) == n_overlap:
            continue
        in_word = codepoints != ord(" ")
        word_hashes = hasher.read(codepoints[n_overlap:], in_word[n_overlap:]).hashes[
            :, 0
        ]
        bigram_input = np.concatenate([last_word_hash, word_hashes])
        last_word_hash = bigram_input[-1:]
        # Hash bigrams by their word hash difference, so all pairs of equal words share a bucket.
        hashes = [word_hashes, mix64(np.diff(bigram_input))]
        # A character n-gram may start or end with a space, but cannot have one in the middle.
        ngram_hashes = codepoints.astype(np.uint64) * _HASH_MULTIPLIER
        is_valid = in_word[:-1] | in_word[1:]
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (
                ngram_hashes[:-1] + codepoints[length - 1 :]
            ) * _HASH_MULTIPLIER
            new_slice = slice(max(n_overlap - length + 1, 0), None)
            hashes.append(ngram_hashes[new_slice][is_valid[new_slice]])
            is_valid = (is_valid & in_word[length - 1 :])[:-1]
        yield (np.concatenate(hashes) >> (64 - _BUCKET_BITS)).astype(np.int32)


def _collapse_whitespace(text: str) -> str:
    """Collapse each run of whitespace to a single space, including leading and trailing runs."""
    return " ".join(f"|{text}|".split())[1:-1]


def _run_gradient_descent(
    sample: list[tuple[str, int]], steps: int, learning_rate: float, seed: int
) -> QualityModel:
    """Minimise cross-entropy loss with SGD, decaying the learning rate linearly to 0."""
    examples = []
    for text, label in sample:
        features = np.concatenate([np.empty(0, np.int32), *_hash_features(text)])
        buckets, counts = np.unique(features, return_counts=True)
        examples.append(
            (buckets, (counts / max(counts.sum(), 1)).astype(np.float32), label)
        )

    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for step, index in enumerate(rng.permutation(steps)):
        buckets, frequencies, label = examples[index % len(examples)]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        logits = doc_embedding @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        embeddings[buckets] = vectors - np.outer(frequencies, weights @ error)
        weights -= np.outer(doc_embedding, error)
        bias -= error
    return QualityModel(embeddings, weights, bias)

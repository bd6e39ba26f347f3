"""Toxicity scoring by noisy-or multiple-instance learning (Maron and Lozano-Pérez, 1998).

A logistic model over hashed words and stems scores each sentence, and a document is clean only if
all its sentences are. The model therefore learns sentence-level scores from document-level labels.
Scoring needs no shuffle.

Any word with benign uses eventually appears in a long enough clean text, so a word's weight decays
once the text is long enough for it to occur by chance. Words that appear in many toxic documents
and no clean ones keep their weight even in very long texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from ringside.llm.rows import with_struct_fields
from ringside.llm.sampling import SampleLimits, labelled_sample
from ringside.llm.texts import WordHasher, code_points, map_texts, split_passages, mix64

SAMPLE_LIMITS = SampleLimits(max_rows=15_000, max_bytes=32 << 20)

_BUCKET_BITS = 22
_STEM_LENGTHS = (4, 6)
_SENTENCE_ENDS = ".!?\n。！？"

# The logit of a sentence with no weighted features.
_BASELINE_LOGIT = -2.0

# A word must be at least this many times as common in toxic documents to get a weight.
_MIN_LIFT = 3
_WEIGHT_EPSILON = 1e-6

# Noisy-or leak: the chance of a toxic label without a toxic sentence. Avoids fitting label noise.
_UNEXPLAINED = 0.01

# A word's weight is halved when a chance occurrence is this many times as likely as a toxic one.
_HALF_WEIGHT_ODDS = 3

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "toxic_sentences": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hash buckets of the selected word and stem features, with their logit weights.

    ``fading`` is the decay rate: the inverse of the text length, in code points, that halves a weight.
    """

    buckets: np.ndarray
    weights: np.ndarray
    fading: np.ndarray


class _Words(NamedTuple):
    """A tokenized passage. Each word has a row of hash buckets, a sentence index and a span."""

    buckets: np.ndarray
    sentences: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample: SampleLimits = SAMPLE_LIMITS,
    steps: int = 400,
    l1: float = 0.1,
    l2: float = 0.5,
    toxic_weight: float = 3.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the model on a ``labelled_sample`` of documents, bounded by the ``sample`` limits.

    The ``l1`` penalty zeroes out neutral words, and ``l2`` spreads weight across co-occurring toxic
    words. Toxic labels are the minority class, so they are upweighted by ``toxic_weight``; otherwise
    regularization shrinks rare insults too much. Scores are best calibrated when it is 1. Without
    toxic examples the model has no features and scores every text as clean.
    """
    examples = labelled_sample(docs, labels, label_col, sample, seed, id_col, text_col)
    return _fit(examples, steps, l1, l2, toxic_weight)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that any sentence is toxic, and ``toxic_sentences``.

    ``toxic_sentences`` lists the sentences at or above the threshold, each with its own ``score``
    and zero-based ``start`` and ``end`` offsets in code points. Text that is null or has no words
    scores 0 and has no toxic sentences. Texts, sentences and words are never truncated. Identical
    texts get identical results, regardless of nulls elsewhere.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        feature_mask = np.zeros(1 << _BUCKET_BITS, bool)
        feature_mask[model.buckets] = True
        predictions = [
            _score_text(text, model, feature_mask, sentence_threshold) for text in texts
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    return with_struct_fields(
        docs,
        map_texts(
            score_batch, text_col, from_arrow_type(_PREDICTION_TYPE).simpleString()
        ),
    )


def _score_text(
    text: str, model: ToxicityModel, feature_mask: np.ndarray, threshold: float
) -> tuple[float, list[tuple]]:
    total_hazard, spans = 0.0, []
    for logit_deltas, starts, ends in _score_sentences(text, model, feature_mask):
        hazards = _hazards(logit_deltas)
        total_hazard += hazards.sum()
        scores = -np.expm1(-hazards)
        is_toxic = scores >= threshold
        spans += zip(
            starts[is_toxic].tolist(),
            ends[is_toxic].tolist(),
            scores[is_toxic].tolist(),
        )
    return -np.expm1(-total_hazard), spans


def _score_sentences(
    text: str, model: ToxicityModel, feature_mask: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield each sentence's logit increase over the baseline and its span, one passage at a time."""
    pending = None
    for words in _tokenize(text):
        rows, columns = feature_mask[words.buckets].nonzero()
        feature_ids = model.buckets.searchsorted(words.buckets[rows, columns])
        weights = model.weights[feature_ids] * _length_decay(
            model.fading[feature_ids], len(text)
        )
        word_fields = (
            words.sentences,
            np.bincount(rows, weights, len(words.starts)),
            *words[2:],
        )
        if pending:
            # The last sentence may continue in this passage, so carry it over as a pseudo-word.
            yield [field[:-1] for field in pending[1:]]
            word_fields = [
                np.append(old[-1], new) for old, new in zip(pending, word_fields)
            ]
        sentence_ids, logit_deltas, starts, ends = word_fields
        boundaries = np.flatnonzero(np.diff(sentence_ids, prepend=-1, append=-1))
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        pending = [
            sentence_ids[first_idx],
            np.add.reduceat(logit_deltas, first_idx),
            starts[first_idx],
            ends[last_idx],
        ]
    if pending:
        yield pending[1:]


def _length_decay(decay_rates: np.ndarray, n_chars: np.ndarray | int) -> np.ndarray:
    return 1 / (1 + (decay_rates * n_chars) ** 2)


def _hazards(logit_deltas: np.ndarray) -> np.ndarray:
    """Return ``-log(1 - score)`` for each sentence, which turns the noisy-or into a sum.

    The score is the logistic probability in excess of the baseline. Neutral sentences therefore
    contribute zero; otherwise any long enough text would score as toxic.
    """
    return np.logaddexp(0, _BASELINE_LOGIT + logit_deltas) - np.logaddexp(
        0, _BASELINE_LOGIT
    )


def _tokenize(text: str) -> Iterator[_Words]:
    """Yield the words (case-insensitive alphanumeric runs) of each passage that has any."""
    hasher = WordHasher(_STEM_LENGTHS)
    offset = 0
    n_terminators = 0
    for passage in split_passages(f"{text} "):
        # Lowercasing has two special cases: İ changes length, and Σ depends on its position.
        points = code_points(passage.replace("İ", "i").lower().replace("ς", "σ"))
        starts, lengths, hashes = hasher.read(
            points, np.strings.isalnum(points.view("<U1"))
        )
        terminators = np.flatnonzero(
            np.isin(points, code_points(_SENTENCE_ENDS), kind="sort")
        )
        if len(starts):
            hashes[:, 0] = mix64(hashes[:, 0])
            buckets = (hashes >> (64 - _BUCKET_BITS)).astype(np.int32)
            sentence_ids = n_terminators + terminators.searchsorted(starts - offset)
            yield _Words(buckets, sentence_ids, starts, starts + lengths)
        offset = offset + len(points)
        n_terminators = n_terminators + len(terminators)


def _fit(
    sample: list[tuple[str, int]], steps: int, l1: float, l2: float, toxic_weight: float
) -> ToxicityModel:
    """Maximize the regularized likelihood of the labels using multiplicative updates.

    A weight grows while its gain on toxic documents exceeds its cost on clean ones plus the
    penalties. Weights stay non-negative, so benign words cannot offset toxic ones.
    """
    buckets, decay_rates = _select_toxic_features(sample)
    if not len(buckets):
        return ToxicityModel(buckets, np.empty(0), decay_rates)
    bucket_to_feature = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_feature[buckets] = np.arange(len(buckets))

    # Map each feature occurrence to its sentence, and each sentence to its document.
    feature_ids, sentence_ids = [], []
    for doc_id, (text, _) in enumerate(sample):
        for words in _tokenize(text):
            word_features = bucket_to_feature[words.buckets]
            feature_ids.append(word_features[word_features >= 0])
            sentence_ids.append(
                doc_id << 32 | words.sentences[(word_features >= 0).nonzero()[0]]
            )
    sentence_keys, sentence_ids = np.unique(
        np.concatenate(sentence_ids), return_inverse=True
    )
    feature_ids, doc_ids = np.concatenate(feature_ids), sentence_keys >> 32
    in_toxic_doc = np.array([label == 1 for _, label in sample])[doc_ids]
    n_chars = np.array([len(text) for text, _ in sample])[doc_ids]
    decay_factors = _length_decay(decay_rates[feature_ids], n_chars[sentence_ids])

    def sum_by_feature(sentence_values: np.ndarray) -> np.ndarray:
        return np.bincount(feature_ids, sentence_values[sentence_ids] * decay_factors)

    weights = np.full(len(buckets), 0.01)
    for _ in range(steps):
        logit_deltas = np.bincount(sentence_ids, weights[feature_ids] * decay_factors)
        doc_hazards = (
            np.bincount(doc_ids, _hazards(logit_deltas)).clip(max=50) + _UNEXPLAINED
        )
        slopes = 1 / (1 + np.exp(-_BASELINE_LOGIT - logit_deltas))
        gain = toxic_weight * sum_by_feature(
            in_toxic_doc * slopes / np.expm1(doc_hazards)[doc_ids]
        )
        cost = sum_by_feature(~in_toxic_doc * slopes) + l1 + l2 * weights
        weights = (weights * np.clip(gain / cost, 0.1, 10) ** 0.2).clip(
            min=_WEIGHT_EPSILON
        )
    return ToxicityModel(
        *(field[weights > _WEIGHT_EPSILON] for field in (buckets, weights, decay_rates))
    )


def _select_toxic_features(
    sample: list[tuple[str, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the high-lift buckets that occur in multiple toxic documents, and their decay rates."""
    doc_freqs = np.zeros((2, 1 << _BUCKET_BITS), np.min_scalar_type(len(sample)))
    label_counts = [0, 0]
    for text, label in sample:
        if doc_buckets := [words.buckets for words in _tokenize(text)]:
            doc_freqs[label, np.concatenate(doc_buckets)] += 1
        label_counts[label] += 1
    buckets = np.flatnonzero(doc_freqs[1] > 1)
    clean_freqs, toxic_freqs = doc_freqs[:, buckets].astype(np.int64)
    has_min_lift = (
        toxic_freqs * label_counts[0] >= _MIN_LIFT * clean_freqs * label_counts[1]
    )

    # Smooth for benign uses that the sample missed, which are less likely for frequent words.
    pseudocounts = 0.5 ** (toxic_freqs / 2)
    docs_per_char = len(sample) / max(sum(len(text) for text, _ in sample), 1)
    decay_rates = (
        docs_per_char * (clean_freqs + pseudocounts) / (_HALF_WEIGHT_ODDS * toxic_freqs)
    )
    return buckets[has_min_lift], decay_rates[has_min_lift]

"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). The ``TOKENIZER_DIR`` environment variable points to
the directory of vocabulary files.
"""

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ringside.functions.sql import literals
from ringside.llm.chat_format import format_conversations
from ringside.llm.embedding_dedup import SubspaceJoin, near_duplicate_vectors
from ringside.llm.fill_in_middle import InfillConfig, fill_in_middle, restore_texts
from ringside.llm.importance import (
    ResampleConfig,
    Features,
    fit_importance,
    rank_documents,
)
from ringside.llm.mixing import Mixture, plan_mix
from ringside.llm.piece_encoding import encode_pieces
from ringside.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from ringside.llm.quality_rules import BASE_RULES, apply_rules
from ringside.llm.sharding import assign_shards
from ringside.llm.simhash import SimHash, near_duplicate_groups
from ringside.llm.token_counts import count_tokens
from ringside.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from ringside.sources.tables import table_path, repartition_small_scan
from ringside.workspace import materialize


class ClassifierTask(NamedTuple):
    """A classifier's holdout predicate (SQL) and the minimum score for a positive prediction."""

    held_out: str
    threshold: float


QUALITY_TASK = ClassifierTask("crc32(string(doc_id)) % 5 = 0", threshold=0.3)
TOXICITY_TASK = ClassifierTask("crc32(string(doc_id)) % 3 = 1", threshold=0.7)
TEXT_DEDUP_CONFIG = SimHash(shingle_words=3, max_distance=3)
EMBEDDING_DEDUP_CONFIG = SubspaceJoin(threshold=0.95)
MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
INFILL_CONFIG = InfillConfig(unit="word", percent=50, suffix_first_percent=80)
INFILL_SEED = 42
TARGET_FEATURES = Features(shortest=1, longest=1, n_buckets=10_000)
RESAMPLE_CONFIG = ResampleConfig(percent=10, min_words=20, seed=2024)
N_SHARDS = 40
TOKEN_LIMIT = 1024
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the training split of the labelled documents."""
    labels = _read_training_labels(spark, data_dir, QUALITY_TASK)
    return fit_quality_model(read_corpus_table(spark, data_dir), labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labelled documents."""
    labels = _read_training_labels(spark, data_dir, TOXICITY_TASK)
    return fit_toxicity_model(read_corpus_table(spark, data_dir), labels)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), TEXT_DEDUP_CONFIG
    ).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of record sizes, checksums and slots for 40 shards balanced by row count.

    A record is the text (empty if null) plus a 16-byte header. ``grown_shard`` is always null,
    because changing the shard count would move rows between all shards.
    """
    records = read_corpus_table(spark, data_dir).selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(materialize(records, "records"), N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot"),
        *("int(NULL) AS grown_shard", "source"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    scored = score_quality(
        read_corpus_table(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, QUALITY_TASK)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, quality filter result and failed rules."""
    base_rules = literals(rule.name for rule in BASE_RULES)
    return apply_rules(read_corpus_table(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"arrays_overlap(failed_rules, array({base_rules})) AS base_failed",
        *("kept", "failed_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the positions of its toxic sentences."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_TASK, "toxic_sentences")


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_pieces(
        docs, vocabulary_path(PIECE_MODEL), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(token_ids, ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mixture with source weights 5, 2, 1, 5, ..."""
    return plan_mix(read_corpus_table(spark, data_dir), MIXTURE)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document and flag those over ``TOKEN_LIMIT``."""
    docs = read_corpus_table(spark, data_dir)
    return count_tokens(docs, vocabulary_path(COUNTING_TOKENIZER)).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, group, and whether it is the representative."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), EMBEDDING_DEDUP_CONFIG
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping prefixes of longer ones."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infill split and digests of the transformed and restored text."""
    transformed = fill_in_middle(
        read_corpus_table(spark, data_dir), INFILL_CONFIG, INFILL_SEED
    )
    return restore_texts(transformed, INFILL_CONFIG).selectExpr(
        *("doc_id", "n_units AS n", "form", "prefix_chars", "middle_chars"),
        "sha2(infill_text, 256) AS output_sha256",
        "sha2(restored_text, 256) AS restored_sha256",
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance score against the benchmark and rank in a 10% sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(
        docs, fit_importance(docs, target, TARGET_FEATURES), RESAMPLE_CONFIG
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, task: ClassifierTask
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(f"NOT ({task.held_out})")


def _select_predictions(
    scored: DataFrame, task: ClassifierTask, *extra_cols: str
) -> DataFrame:
    predicted = f"int(score >= {task.threshold!r}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{task.held_out} AS held_out", "score", predicted, *extra_cols
    )

"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and
read back as the next stage's ``docs``, so executor loss recomputes at most part of one stage. Both
filters are trained on the labelled documents in ``sf_dir``, regardless of their input.

Null text is treated as empty. Texts without words form a single duplicate group and are excluded
from the mix. Deduplication keeps one copy of identical rows. Every stage except the last preserves
its input columns, whatever their names, and empty input produces empty output. Very long texts are
scored, compared and encoded without truncation. Thresholds are inclusive: a score equal to the
threshold counts as good quality or as toxic. Among duplicates the smallest id is kept, nulls last.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from ringside.llm import queries
from ringside.llm.mixing import mix_sources
from ringside.llm.piece_encoding import encode_pieces
from ringside.llm.quality_classifier import score_quality
from ringside.llm.simhash import drop_near_duplicates
from ringside.llm.toxicity import score_toxicity
from ringside.session import build_session
from ringside.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    scored = score_quality(_nest_as_struct(docs), queries.quality_model(spark, sf_dir))
    return scored.filter(col("score") >= queries.QUALITY_TASK.threshold).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity model does not flag."""
    scored = score_toxicity(
        _nest_as_struct(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored.filter(col("score") < queries.TOXICITY_TASK.threshold).select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.TEXT_DEDUP_CONFIG)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share, truncating at most one document per source."""
    mixed = mix_sources(_nest_as_struct(docs), queries.MIXTURE)
    truncated = col("doc").withField("text", col("text"))
    if "n_chars" in docs.columns:
        truncated = truncated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return mixed.select(
        when(mixed.is_cut, truncated).otherwise(mixed.doc).alias("doc")
    ).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with a trailing EOS token and flag whether it decodes losslessly."""
    model_path = queries.vocabulary_path(queries.PIECE_MODEL)
    return encode_pieces(docs, model_path, with_decoded=True).selectExpr(
        *("doc_id", "source", "token_ids", "bigint(size(token_ids)) AS n_tokens"),
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _nest_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct to avoid name collisions with columns operators add."""
    return docs.select("doc_id", "text", "source", struct("*").alias("doc"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output_path
    )

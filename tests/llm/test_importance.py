import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from ringside.llm import queries
from ringside.llm.importance import (
    ResampleConfig,
    Features,
    ImportanceModel,
    fit_importance,
    rank_documents,
    resample,
    weigh_documents,
)
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_columns_added,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_buckets(text: str | None, features: Features) -> list[int]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [
        zlib.crc32(" ".join(words[start : start + length]).encode())
        % features.n_buckets
        for length in range(features.shortest, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_ranks(
    documents: list[dict], target: list, features: Features, config: ResampleConfig
) -> list[dict]:
    doc_buckets = [reference_buckets(doc["text"], features) for doc in documents]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target for bucket in reference_buckets(text, features)
    )
    source_total = source_counts.total() + features.n_buckets
    target_total = target_counts.total() + features.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows, eligible = [], []
    for doc, buckets in zip(documents, doc_buckets):
        weight = sum(map(log_ratios.get, buckets)) // max(len(buckets), 1)
        uniform = (
            brute_force.seeded_random_ints(config.seed, doc["doc_id"])[0] + 0.5
        ) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        values = {
            "n_features": len(buckets),
            "weight": weight,
            "score": score,
            "rank": None,
        }
        rows.append({"doc_id": doc["doc_id"]} | values)
        if len(reference_buckets(doc["text"], Features(1, 1))) >= config.min_words:
            eligible.append(rows[-1])
    eligible.sort(key=lambda row: (-row["score"], row["doc_id"] is None, row["doc_id"]))
    for rank, row in enumerate(
        eligible[: config.percent * len(eligible) // 100], start=1
    ):
        row["rank"] = rank
    return rows


def test_query_matches_reference(spark, corpus_dir, documents):
    target = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_ranks(
        documents, target, Features(1, 1, 10_000), ResampleConfig(10, 20, 2024)
    )
    ranks_df = queries.importance_ranks(spark, corpus_dir)
    assert {dtype for _, dtype in ranks_df.dtypes} == {"bigint"}
    assert_rows_equal(ranks_df, expected)


@pytest.mark.parametrize("features", [Features(1, 2, 97), Features(3, 4, 5000)])
def test_ngram_features_on_edge_case_rows(spark, odd_docs, features):
    target = [generate_text(1, 60), None, "Two, words_", "İstanbul ẞ 漢字"]
    config = ResampleConfig(70, 2, seed=5)
    model = fit_importance(
        odd_docs, create_documents_df(spark, make_documents(target)), features
    )
    expected = reference_ranks(make_edge_case_documents(), target, features, config)
    assert_columns_added(
        weigh_documents(odd_docs, model), odd_docs, "n_words", "n_features", "weight"
    )
    assert_rows_equal(rank_documents(odd_docs, model, config), expected)
    sampled_df = resample(odd_docs, model, config)
    assert_columns_added(sampled_df, odd_docs, "weight", "score", "rank")
    ranks = [(row["doc_id"], row["rank"]) for row in expected if row["rank"]]
    assert_rows_equal(sampled_df.select("doc_id", "rank"), ranks)


def test_empty_tables_and_texts_without_words(spark, no_docs):
    model = fit_importance(no_docs, no_docs)
    assert not model.gains.any()
    assert_rows_equal(rank_documents(no_docs, model), [])
    blank_df = create_documents_df(spark, make_documents([None, "", "?!"]))
    weighted_df = weigh_documents(blank_df, fit_importance(blank_df, no_docs))
    assert_rows_equal(
        weighted_df.select("n_words", "n_features", "weight"), [(0, 0, 0)] * 3
    )


def test_breaks_ties_by_smallest_id_and_spreads_duplicates_across_partitions(
    spark, as_if_large
):
    docs = spark.range(12_000).selectExpr(
        "IF(id < 4000, 0, id) AS doc_id", "'same' AS text"
    )
    model = ImportanceModel(Features(1, 1, 1), np.zeros(1, np.int64))
    ranked_df = rank_documents(docs, model, ResampleConfig(100, 0))
    rows = ranked_df.selectExpr(
        "rank", "-score", "doc_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.rank for row in rows) == list(range(1, 12_001))
    assert [row[1:3] for row in sorted(rows)] == sorted(row[1:3] for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 2500


def test_resample_favours_texts_similar_to_target(spark):
    texts = [
        generate_text(n, 40).replace("a", "y") if n % 5 == 0 else generate_text(n, 40)
        for n in range(1000)
    ]
    target = [
        " ".join(re.findall(r"\w*y\w*", generate_text(-1, 20_000).replace("a", "y")))
    ]
    docs = create_documents_df(spark, make_documents(texts))
    model = fit_importance(
        docs, create_documents_df(spark, make_documents(target)), Features(1, 1)
    )
    sampled_rows = resample(docs, model).collect()
    assert (
        len(sampled_rows) == 100
        and sum(row.doc_id % 5 == 0 for row in sampled_rows) > 30
    )

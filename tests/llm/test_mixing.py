import re
from collections import Counter
from itertools import cycle

import pytest

from ringside.llm import prefix_sums, queries
from ringside.llm.mixing import Mixture, mix_sources, plan_mix
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    assert_columns_added,
    make_document,
    create_documents_df,
    sort_by_seeded_hash,
    make_edge_case_documents,
    generate_text,
    words,
)


def compute_capped_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if rate * weights[name] > 3 * sizes[name]
        }
        if not capped:
            return targets | {name: rate * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def count_words_by_source(documents) -> Counter:
    sizes = Counter()
    for doc in documents:
        sizes[doc["source"]] += len(words(doc["text"]))
    return sizes


def make_skewed_documents() -> list[dict]:
    counts = {"Z": 2, "a": 200, "b": 30, "é": 25, "￿": 40, "😀": 1, None: 12}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        make_document(n, generate_text(n, 5 + n % 40), source)
        for n, source in enumerate(sources)
    ]


def assert_mixing_plan(plan_df, documents) -> None:
    sizes = count_words_by_source(documents)
    rows_by_id = {row.doc_id: row for row in plan_df.collect()}
    assert plan_df.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert len(rows_by_id) == len(documents)
    assert all(
        rows_by_id[doc["doc_id"]].size == len(words(doc["text"])) for doc in documents
    )
    for source, target in compute_capped_targets(sizes).items():
        source_rows = [
            rows_by_id[doc["doc_id"]] for doc in documents if doc["source"] == source
        ]
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = round(target) // sizes[source]
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1


def test_query_meets_source_budgets_without_python_udfs(
    spark, corpus_dir, documents, written_plans
):
    plan_df = queries.source_mix(spark, corpus_dir)
    assert_mixing_plan(plan_df, documents)
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*written_plans, get_physical_plan(plan_df)])
    )


def test_redistributes_excess_budget_from_capped_sources(spark, as_if_large, settings):
    docs = create_documents_df(spark, make_skewed_documents())
    plan_df = plan_mix(docs, queries.MIXTURE)
    assert_mixing_plan(plan_df, make_skewed_documents())
    baseline = plan_df.collect()
    settings("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(plan_mix(docs.repartition(4), queries.MIXTURE), baseline)


def test_sampled_word_counts_match_sequential_reference(spark):
    docs = create_documents_df(spark, make_skewed_documents())
    expected_counts = Counter()
    rows = sort_by_seeded_hash(docs)
    for source, target in compute_capped_targets(
        count_words_by_source(make_skewed_documents())
    ).items():
        budget = int(target + 0.5)
        row_iter = cycle([row for row in rows if row.source == source])
        while budget:
            row = next(row_iter)
            expected_counts[row.doc_id] += (
                n_words := min(len(words(row.text)), budget)
            )
            budget -= n_words
    plan_df = plan_mix(docs, queries.MIXTURE)
    assert_rows_equal(
        plan_df["doc_id", "taken"],
        [(row.doc_id, expected_counts[row.doc_id]) for row in rows],
    )


def test_breaks_hash_ties_by_id_and_rounds_budget_half_up(spark, monkeypatch):
    def derive_with_constant_hash(df, derive=prefix_sums.derive, **columns):
        return derive(
            df,
            **{
                name: "0L" if name == "_draw" else expr
                for name, expr in columns.items()
            },
        )

    monkeypatch.setattr(prefix_sums, "derive", derive_with_constant_hash)
    docs = create_documents_df(
        spark, [make_document(doc_id, "one two three") for doc_id in (None, 2, 1)]
    )
    plan_df = plan_mix(docs, Mixture([1], share=0.5))
    assert_rows_equal(plan_df["doc_id", "taken"], [(1, 3), (2, 2), (None, 0)])


def test_weights_by_source_name(spark):
    mixture = Mixture({"a": 3, None: 1, "absent": 9}, share=0.1)
    mixed_rows = mix_sources(
        create_documents_df(spark, make_skewed_documents()), mixture
    ).collect()
    budget = count_words_by_source(make_skewed_documents()).total() / 10
    assert count_words_by_source(mixed_rows) == {
        "a": round(budget * 0.75),
        None: round(budget * 0.25),
    }


def test_edge_case_rows_are_upsampled_and_truncated_at_word_boundaries(odd_docs):
    mixed_df = mix_sources(odd_docs, queries.MIXTURE)
    assert_columns_added(mixed_df, odd_docs, "epoch", "n_words", "is_cut")
    rows = mixed_df.collect()
    original_texts = [doc["text"] or "" for doc in make_edge_case_documents()]
    targets = compute_capped_targets(count_words_by_source(make_edge_case_documents()))
    assert count_words_by_source(rows) == {
        source: round(n) for source, n in targets.items()
    }
    for row in rows:
        assert row.n_words == len(words(row.text)) > 0
        assert row.is_cut == (row.text not in original_texts)
        assert any(text.startswith(row.text) for text in original_texts)


def test_duplicate_rows_are_sampled_independently(spark, as_if_large):
    docs = spark.range(9000).selectExpr(
        "IF(id < 3000, 0, id) AS doc_id", "'two words' AS text", "'web' AS source"
    )
    rows = mix_sources(docs, Mixture([1], share=0.5)).collect()
    assert len(rows) == 4500 and 1400 < sum(row.doc_id == 0 for row in rows) < 1600


def test_empty_table_and_blank_texts(spark, no_docs):
    assert_rows_equal(plan_mix(no_docs, queries.MIXTURE), [])
    blank_df = create_documents_df(
        spark, [make_document(1, None), make_document(2, " ", None)]
    )
    assert_rows_equal(
        plan_mix(blank_df, queries.MIXTURE), [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    )


@pytest.mark.parametrize("weights", [(), (0,), {"a": 1, "b": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="positive weight"):
        Mixture(weights)

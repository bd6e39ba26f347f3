import math
import random
import zlib
from dataclasses import replace

import numpy as np
import pytest

from ringside.llm import quality_classifier, queries, toxicity
from ringside.llm.quality_classifier import fit_quality_model, score_quality
from ringside.llm.sampling import SampleLimits, labelled_sample
from ringside.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_columns_added,
    create_documents_df,
    make_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
TASKS = [
    (queries.quality_scores, "quality", 5, 0, 0.3),
    (queries.toxicity_scores, "toxic", 3, 1, 0.7),
]
# These insults are made up for the tests.
INSULTS = ["grobnik", "plonkwit", "wuzzard"]


@pytest.mark.parametrize("query, label, folds, fold, threshold", TASKS)
def test_held_out_accuracy(spark, data_root, query, label, folds, fold, threshold):
    input_dir = str(data_root / "sf0.1")
    labels = queries.read_corpus_table(spark, input_dir, "labels")
    rows = query(spark, input_dir).join(labels, "doc_id", "left").collect()
    assert len(rows) == queries.read_corpus_table(spark, input_dir).count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    min_recall = {"quality": (0.97, 0.99), "toxic": (0.99, 0.88)}[label]
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        ]
        assert sum(correct) / len(correct) >= min_recall[value]


@pytest.mark.parametrize("query, label, folds, fold, threshold", TASKS)
def test_scores_depend_only_on_texts_and_training_labels(
    spark, corpus_dir, tmp_path, query, label, folds, fold, threshold
):
    flipped = (
        f"IF(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label}) AS {label}"
    )
    labels = queries.read_corpus_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus_table(spark, corpus_dir).select("doc_id", "text")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, corpus_dir).collect())


@pytest.fixture(scope="module")
def examples(spark):
    """Build training data with symbol noise in every fourth text and an insult in every fifth."""
    rng, texts = random.Random(0), []
    for n in range(300):
        tokens = generate_text(n, 80).split()
        if n % 5 == 0:
            tokens.insert(rng.randrange(80), INSULTS[n % 3])
        texts.append(("$$$ " if n % 4 == 0 else " ").join(tokens))
    labels = [(n, int(n % 4 > 0), int(n % 5 == 0)) for n in range(300)]
    return create_documents_df(spark, make_documents(texts)), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def models(examples):
    return fit_quality_model(*examples), fit_toxicity_model(*examples)


def test_locates_toxic_sentences(spark, models):
    texts = [
        "İ 😀 like it. You GROBNIK, you!\nFine words. What a wuzzard",
        f"{LONG_TEXT} One last plonkwit.",
        LONG_TEXT,
    ]
    scored = score_toxicity(
        create_documents_df(spark, make_documents(texts)), models[1]
    )
    assert get_physical_plan(scored.filter("score < 0.7")).count("ArrowEvalPython") == 1
    rows = sorted(scored.collect())
    assert [[row.text[a:b] for a, b, _ in row.toxic_sentences] for row in rows] == [
        ["You GROBNIK, you", "What a wuzzard"],
        ["One last plonkwit"],
        [],
    ]
    first, second = (span.score for span in rows[0].toxic_sentences)
    assert rows[0].score == pytest.approx(1 - (1 - first) * (1 - second))
    assert rows[1].score > 0.7 > 0.1 > rows[2].score


def test_quality_score_uses_full_text(spark, models, monkeypatch):
    model = models[0]
    docs = create_documents_df(
        spark,
        make_documents(
            [LONG_TEXT, LONG_TEXT[:300_000] + LONG_TEXT.replace(" ", "$$$ ")]
        ),
    )
    scores = score_quality(docs, model).select("doc_id", "score").collect()
    assert scores[0].score > 0.9 and scores[1].score < 0.3
    monkeypatch.setattr("ringside.llm.texts.PASSAGE_CHARS", 1000)
    assert_rows_equal(score_quality(docs, model).select("doc_id", "score"), scores)


@pytest.mark.parametrize(
    "fit, score, added, untrained",
    [
        (fit_quality_model, score_quality, ["score"], 0.5),
        (fit_toxicity_model, score_toxicity, ["score", "toxic_sentences"], 0.0),
    ],
)
def test_handles_edge_case_rows(spark, odd_docs, no_docs, fit, score, added, untrained):
    labels = [(n, n % 2, n % 2) for n in range(-5, 12)] + [(None, 1, 1), (3, None, 7)]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    model = fit(odd_docs, labels)
    scored = score(odd_docs, model)
    assert_columns_added(scored, odd_docs, *added)
    scores = [row.score for row in scored.collect()]
    assert len(scores) == odd_docs.count() and all(0 <= value <= 1 for value in scores)
    assert scores[0] == scores[1] == scores[2]
    assert_rows_equal(score(no_docs, model), [])
    assert {row.score for row in score(odd_docs, fit(no_docs, labels)).collect()} == {
        untrained
    }


@pytest.mark.parametrize("passage_chars", [1, 20, 1 << 18])
def test_scores_match_brute_force_for_any_passage_size(
    spark, models, monkeypatch, passage_chars
):
    monkeypatch.setattr("ringside.llm.texts.PASSAGE_CHARS", passage_chars)
    parts = [
        *INSULTS,
        "GROB",
        "$$$",
        "ΣΑΣ",
        "İ",
        "😀",
        "a",
        " ",
        " ",
        "   ",
        "\xa0",
        ".",
        "\n",
        "。",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:-1],
        *("".join(random.Random(seed).choices(parts, k=60)) for seed in range(30)),
        "grobnik" * 100,
        "-".join(["wuzzard", *"ab" * 200, "plonkwit"]),
        f"grobnik{' ' * 100}wuzzard{'.' * 100}",
    ]
    docs, (quality_model, toxicity_model) = (
        create_documents_df(spark, make_documents(texts)),
        models,
    )
    for row in score_quality(docs, quality_model).collect():
        assert row.score == pytest.approx(
            brute_force.quality_score(row.text, quality_model), rel=1e-4
        )
    for row in score_toxicity(docs, toxicity_model, sentence_threshold=0).collect():
        sentences = brute_force.toxic_sentences(row.text, toxicity_model)
        assert list(map(tuple, row.toxic_sentences)) == list(
            map(pytest.approx, sentences)
        )
        assert row.score == pytest.approx(
            1 - math.prod(1 - score for *_, score in sentences)
        )


def test_gradient_descent_step_matches_numerical_gradient():
    initial, updated = (
        quality_classifier._run_gradient_descent([("to be to", 1)], n, 0.1, 0)
        for n in (0, 1)
    )
    for bucket in brute_force.quality_buckets("to be to"):
        perturbed = replace(initial, embeddings=initial.embeddings.copy())
        perturbed.embeddings[bucket, 3] += 1e-4
        gradient = (
            math.log(brute_force.quality_score("to be to", perturbed) / 0.5) / 1e-4
        )
        assert updated.embeddings[bucket, 3] == pytest.approx(0.1 * gradient, rel=1e-3)


@pytest.mark.parametrize("toxic_weight", [1, 3])
def test_toxicity_weights_are_locally_optimal(toxic_weight):
    sample = [
        (f"{INSULTS[n % 3] * (n % 2)} {generate_text(n, 20)}", n % 2) for n in range(40)
    ]
    model = toxicity._fit(sample, steps=400, l1=0.1, l2=0.5, toxic_weight=toxic_weight)

    def objective(weights: np.ndarray) -> float:
        total = -0.1 * weights.sum() - 0.25 * weights @ weights
        for text, label in sample:
            sentences = brute_force.toxic_sentences(
                text, replace(model, weights=weights)
            )
            clean_prob = math.exp(-0.01) * math.prod(
                1 - score for *_, score in sentences
            )
            total += (
                toxic_weight * math.log(1 - clean_prob)
                if label
                else math.log(clean_prob)
            )
        return total

    for index in model.weights.argsort()[-9:]:
        delta = 0.05 * (np.arange(len(model.weights)) == index)
        assert objective(model.weights) > max(
            objective(model.weights + d) for d in (delta, -delta)
        )


def test_long_document_is_flagged_only_with_toxic_sentence(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    rng = random.Random(0)
    docs, labels = (
        queries.read_corpus_table(spark, input_dir, n) for n in ("documents", "labels")
    )
    held_out = sorted(
        docs.filter(queries.TOXICITY_TASK.held_out).join(labels, "doc_id").collect()
    )
    clean_texts = [row.text for row in held_out if row.toxic == 0]
    long_texts = ["\n".join(rng.sample(clean_texts, 200)) for _ in range(20)]
    # This insult is made up for the test.
    insult = "You are a worthless idiot"
    toxic_texts = [
        f"{text[:200_000]}\n{insult}.{text[200_000:]}" for text in long_texts
    ]
    model = queries.toxicity_model(spark, input_dir)
    for row in score_toxicity(
        create_documents_df(spark, make_documents(long_texts + toxic_texts)), model
    ).collect():
        flagged = [row.text[start:end] for start, end, _ in row.toxic_sentences]
        assert (row.score >= 0.7, flagged) == (
            (False, []) if row.doc_id < 20 else (True, [insult])
        )


def test_sample_respects_row_and_byte_limits(spark, examples):
    by_rows = labelled_sample(
        *examples, "toxic", SampleLimits(max_rows=25, max_bytes=10**6)
    )
    assert len(set(by_rows)) == 25
    by_bytes = labelled_sample(
        *examples, "toxic", SampleLimits(max_rows=25, max_bytes=9000)
    )
    assert 8000 < sum(len(text) for text, _ in by_bytes) <= 9000
    assert by_bytes == by_rows[: len(by_bytes)]


def test_sample_drops_duplicates_and_conflicting_or_invalid_labels(spark):
    docs = create_documents_df(spark, make_documents(["a", "a", "b", "c", None]))
    labels = [
        (0, 1, 1),
        (1, 1, 1),
        (2, 1, 1),
        (2, 0, 0),
        (3, 2, 2),
        (4, 0, 0),
        (9, 1, 1),
    ]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    sample = labelled_sample(docs, labels, "quality", SampleLimits(10, 1000))
    assert sorted(sample) == [("", 0), ("a", 1)]

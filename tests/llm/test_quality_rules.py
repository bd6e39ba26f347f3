import re
from collections import Counter

import pytest

from ringside.llm import queries
from ringside.llm.quality_rules import STOP_WORDS, Rule, apply_rules
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    words,
)


def plain_counts(doc: dict) -> dict:
    text = doc["text"] or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return {
        "doc_id": doc["doc_id"],
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def passes_quality_rules(doc: dict) -> bool:
    _, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = plain_counts(
        doc
    ).values()
    lines = [
        tokens for line in (doc["text"] or "").split("\n") if (tokens := words(line))
    ]
    return (
        n_words >= 50
        and 2 * n_repeat_words <= n_words
        and 2 * n_words <= word_chars <= 12 * n_words
        and 10 * n_symbols <= n_words
        and 50 * sum(word.lower() in STOP_WORDS for word in words(doc["text"]))
        >= n_words
        and 2 * n_dup_lines <= len(lines)
        and 10 * sum(line[0][0] in "-*•‣◦" for line in lines) <= 9 * len(lines)
        and 10 * sum(line[-1].endswith(("...", "…")) for line in lines)
        <= 3 * len(lines)
    )


def test_query_matches_reference_in_single_pass(spark, corpus_dir, documents):
    result_df = queries.quality_verdicts(spark, corpus_dir)
    expected = [
        row
        | {
            "base_failed": row["n_words"] < 50
            or 2 * row["n_repeat_words"] > row["n_words"]
        }
        for row in map(plain_counts, documents)
    ]
    plan = get_physical_plan(result_df.filter("kept"))
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("Generate") == 1
    expected = [
        row | {"kept": passes_quality_rules(doc)}
        for row, doc in zip(expected, documents)
    ]
    assert_rows_equal(result_df.drop("failed_rules"), expected)


def test_filter_agrees_with_quality_labels(spark, corpus_dir):
    labels_df = queries.read_corpus_table(spark, corpus_dir, "labels")
    rows = (
        queries.quality_verdicts(spark, corpus_dir).join(labels_df, "doc_id").collect()
    )
    assert not any(row.kept for row in rows if row.base_failed)
    label_matches = [row.kept == row.quality for row in rows if not row.base_failed]
    assert sum(label_matches) / len(label_matches) > 0.99


def test_edge_case_rows(odd_docs, no_docs):
    expected = [
        plain_counts(doc) | {"kept": passes_quality_rules(doc)}
        for doc in make_edge_case_documents()
    ]
    result_df = apply_rules(odd_docs)
    assert_rows_equal(result_df.select(*expected[0]), expected)
    assert_rows_equal(
        result_df.filter("text IS NULL").select("kept", "words"), [(False, "extra")]
    )
    assert_rows_equal(apply_rules(no_docs), [])


def test_each_rule_enforces_its_threshold(spark):
    def make_distinct_words(n: int) -> str:
        return " ".join(f"w{k}" for k in range(n))

    lines = [generate_text(n, 10) for n in range(10)]
    phrase = f"the {make_distinct_words(24)}"
    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        f"{phrase} {generate_text(1, 50)} {phrase}": [],
        f"{phrase} {generate_text(1, 49)} {phrase}": ["repeated_phrases"],
        generate_text(1, 50) + "a" * 400: ["word_length"],
        generate_text(1, 70) + "#*$%&|<": [],
        generate_text(1, 70) + "#*$%&|<>": ["symbols"],
        f"THE {make_distinct_words(49)}": [],
        f"THE {make_distinct_words(50)}": ["few_stop_words"],
        "\n \n".join(f"{line}\nMenu\nHome" for line in lines): ["repeated_lines"],
        "\n".join(f" - {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..\r" for line in lines): ["ellipsis_lines"],
    }
    result_df = apply_rules(create_documents_df(spark, make_documents(cases))).select(
        "doc_id", "failed_rules", "kept"
    )
    assert_rows_equal(
        result_df, [(n, failed, not failed) for n, failed in enumerate(cases.values())]
    )


def test_custom_rules(spark):
    docs = spark.createDataFrame([("ja ja nej",), ("nej nej ja",)], "body string")
    rules = [Rule("agreeable", "n_stop_words", per="n_words", high=0.5)]
    valid_df = apply_rules(docs, rules, ["JA"], "body").filter("kept")
    assert_rows_equal(valid_df.select("body"), [("nej nej ja",)])
    with pytest.raises(ValueError, match="n_pages"):
        apply_rules(docs, [Rule("long", "n_pages", high=3)])

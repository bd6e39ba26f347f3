import random
from collections import Counter
from os.path import commonprefix

from pyspark.sql.functions import col, spark_partition_id

from ringside.llm.fingerprints import (
    common_extension,
    compare_texts,
    fingerprint_texts,
    spans_equal,
)
from ringside.llm.neighbours import with_preceding_text
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, assert_columns_added, make_edge_case_documents


def test_edge_case_fingerprints_match_horners_rule(odd_docs, no_docs):
    fingerprinted = fingerprint_texts(odd_docs)
    assert_columns_added(fingerprinted, odd_docs, "fingerprint")
    assert_rows_equal(
        fingerprinted.select("doc_id", "fingerprint"),
        [
            (doc["doc_id"], brute_force.fingerprint(doc["text"] or ""))
            for doc in make_edge_case_documents()
        ],
    )
    assert_rows_equal(compare_texts(no_docs, ["lang"]), [])


def test_finds_common_prefixes_and_suffixes(spark):
    rng = random.Random(0)
    short_texts = [
        "".join(rng.choices("a\x00😀", k=rng.randrange(7))) for _ in range(600)
    ]
    # These two collide under every polynomial hash modulo a power of two.
    thue_morse = [
        "".join(pair[n.bit_count() % 2] for n in range(4096)) for pair in ("ab", "ba")
    ]
    pairs = [
        *zip(short_texts[::2], short_texts[1::2]),
        (None, ""),
        tuple(thue_morse),
        ("\U0010ffff" * 9000, "\U0010ffff" * 4097),
        (LONG_TEXT, f"{LONG_TEXT[:400_000]}?{LONG_TEXT[400_005:]}"),
    ]
    compared = compare_texts(
        spark.createDataFrame(pairs, "text string, other string"), ["other"]
    )
    assert (
        get_physical_plan(compared.filter("other_match.likeness > 0.5")).count(
            "ArrowEvalPython"
        )
        == 1
    )
    assert_rows_equal(
        compared.selectExpr(
            "fingerprint = other_match.fingerprint", "other_match.*"
        ).drop("fingerprint"),
        [
            ((a or "") == b, *brute_force.prefix_suffix_overlap(a or "", b))
            for a, b in pairs
        ],
    )


def test_span_equality_and_common_extension_match_brute_force(spark):
    rng, cases, expected = random.Random(1), [], []
    texts = [None, "", "ab" * 1500, "ab" * 1100 + "c" + "ab" * 400, "😀ab" * 3]
    offsets = [None, -1, 0, 0, 1, 2, 4, 9, 2046, 2200, 3000, 2**63 - 1]
    for case_id in range(1500):
        (a, b), (i, j, n) = rng.choices(texts, k=2), rng.choices(offsets, k=3)
        cases.append((case_id, a, b, i, j, n))
        a, b = a or "", b or ""
        offsets_valid = i in range(len(a) + 1) and j in range(len(b) + 1)
        spans_valid = offsets_valid and n in range(min(len(a) - i, len(b) - j) + 1)
        equal = a[i : i + n] == b[j : j + n] if spans_valid else None
        expected.append(
            (
                case_id,
                equal,
                len(commonprefix([a[i:], b[j:]])) if offsets_valid else None,
            )
        )
    df = spark.createDataFrame(
        cases, "number int, a string, b string, i long, j long, n long"
    )
    i, j, n = map(col, "ijn")
    result_columns = spans_equal("a", i, "b", j, n), common_extension("a", i, "b", j)
    assert_rows_equal(df.select("number", *result_columns), expected)


def test_preceding_text_uses_one_balanced_shuffle(spark):
    ids = sorted(random.Random(2).sample(range(-(2**62), 2**62 - 1), 1000)) + [
        2**63 - 1
    ]
    docs = spark.createDataFrame(
        [(n, str(n)) for n in ids[::-1]], "doc_id long, text string"
    )
    paired = with_preceding_text(docs)
    assert (
        get_physical_plan(paired).count("Exchange")
        == get_physical_plan(paired).count("ArrowEvalPython")
        == 1
    )
    assert_rows_equal(
        paired, [(n, str(n), str(ids[index - 1])) for index, n in enumerate(ids)]
    )
    assert max(Counter(paired.select(spark_partition_id()).collect()).values()) < 250


def test_preceding_text_links_edge_case_rows_in_one_cycle(odd_docs, no_docs):
    paired = with_preceding_text(odd_docs)
    assert_columns_added(paired, odd_docs, "preceding_text")
    assert_rows_equal(
        paired.drop("preceding_text"), odd_docs.drop("preceding_text").collect()
    )
    links = set(paired.select("doc_id", "text", "preceding_text").collect())
    assert len(links) == odd_docs.distinct().count()
    assert Counter(link.text for link in links) == Counter(
        link.preceding_text for link in links
    )
    assert {(1, "", None), (4, "Two  WORDS", "one")} < links
    assert_rows_equal(with_preceding_text(no_docs), [])


def test_duplicate_rows_share_preceding_text_without_partition_skew(spark, as_if_large):
    docs = spark.range(15_000).selectExpr(
        "greatest(id, 5000) AS doc_id", "string(doc_id) AS text"
    )
    rows = (
        with_preceding_text(docs)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert [row.preceding_text for row in rows if row.doc_id == 5000] == [
        "14999"
    ] * 5001
    assert max(Counter(row.task for row in rows).values()) < 3500

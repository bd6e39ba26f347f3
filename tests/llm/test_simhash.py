import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ringside.llm import queries, simhash
from ringside.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def to_signed_fingerprints(groups: list[tuple]) -> list[tuple]:
    return [
        (doc_id, bits - (bits >> 63 << 64), group) for doc_id, bits, group in groups
    ]


def test_query_matches_reference(spark, corpus_dir, documents):
    expected = [
        {"doc_id": doc_id, "fingerprint": f"{bits:016x}", "component_id": group}
        for doc_id, bits, group in brute_force.simhash_groups(documents)
    ]
    assert_rows_equal(queries.simhash_groups(spark, corpus_dir), expected)


def test_edge_case_rows(odd_docs):
    expected = to_signed_fingerprints(
        brute_force.simhash_groups(make_edge_case_documents())
    )
    assert expected[:3] == [(0, 0, 0), (1, 0, 0), (2, 0, 0)] and expected[-1][2] is None
    assert_rows_equal(near_duplicate_groups(odd_docs), expected)


def test_keeps_one_row_per_duplicate_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [0, 3, 4, 6, 7, 8, 9, 10, -5, -5, 2**63 - 1, None]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "key"),
        [(doc_id, "extra") for doc_id in expected_ids],
    )


def test_texts_are_shuffled_only_once(odd_docs, as_if_large):
    plan = get_physical_plan(drop_near_duplicates(odd_docs))
    # Skip plan lines starting with a colon: they are the join's left side, which has only keys.
    text_side_plan = "".join(
        line for line in plan.splitlines() if line.lstrip()[:1] != ":"
    )
    assert "partial_first" in text_side_plan and text_side_plan.count("Exchange") == 1


def test_empty_table(no_docs):
    assert_rows_equal(near_duplicate_groups(no_docs), [])


@pytest.mark.parametrize(
    "rule", [SimHash(page_size=4), SimHash(max_distance=4, segments=3)]
)
def test_links_all_pairs_within_max_hamming_distance(
    spark, monkeypatch, as_if_large, rule
):
    """Parse texts as fingerprints to cover pairs at each distance, a chain and a dense cluster."""
    monkeypatch.setattr(simhash, "fingerprint", lambda text, _: int(text) - 2**63)
    rng = random.Random(1)

    def flip_random_bits(bits: int, n: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(bits, 1 + n % 6) for n, bits in enumerate(fingerprints)
    ]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(14) for _ in range(100)]
    for _ in range(60):
        fingerprints.append(flip_random_bits(fingerprints[-1], 3))
    expected_groups = brute_force.min_component_ids(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count()
        <= rule.max_distance,
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, make_documents(map(str, fingerprints))), rule
    )
    assert_rows_equal(groups_df.drop("fingerprint"), enumerate(expected_groups))


def test_skewed_segment_is_spread_across_partitions_even_when_broadcastable(
    spark, settings, monkeypatch
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes_df = spark.range(6000).selectExpr(
        "IF(id < 2000, shiftleft(id, 32), xxhash64(id)) AS node"
    )
    monkeypatch.setattr(DataFrame, "mapInArrow", lambda df, *_: df)
    edges_df = simhash._build_edges(nodes_df, SimHash(page_size=128))
    partition_counts = (
        edges_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(n for _, n in partition_counts) < 0.4 * sum(
        n for _, n in partition_counts
    )


@pytest.mark.parametrize("length", [1, 2, 5])
@pytest.mark.parametrize("n_words", [0, 1, 4, 5, 6, 200])
def test_shingles_span_chunk_boundaries(monkeypatch, length, n_words):
    monkeypatch.setattr("ringside.llm.texts.PASSAGE_CHARS", 9)
    text = generate_text(5, n_words)
    assert simhash.fingerprint(text, length) % 2**64 == brute_force.simhash(
        text, length
    )

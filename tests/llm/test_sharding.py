import zlib
from collections import Counter

import pyarrow.parquet as pq

from ringside.llm import queries
from ringside.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    assert_columns_added,
    create_documents_df,
    sort_by_seeded_hash,
    make_edge_case_documents,
)


def assert_balanced_contiguous_shards(rows: list, n_shards: int) -> None:
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def mixed_source_df(spark):
    source_expr = (
        "IF(id < 3000, 'web', IF(id < 4500, 'code', IF(id < 4900, 'law', NULL)))"
    )
    return spark.range(5003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_query_returns_manifest_entry_for_every_record(spark, tmp_path, documents):
    documents = [*documents, *make_edge_case_documents()]
    create_documents_df(spark, documents).write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = queries.stratified_shards(spark, str(tmp_path))
    assert_balanced_contiguous_shards(manifest_df.collect(), 40)
    records = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in documents]
    assert_rows_equal(
        manifest_df.drop("shard", "slot", "source"),
        [
            (doc_id, len(data) + 16, zlib.crc32(data), "rows", None)
            for doc_id, data in records
        ],
    )


def test_each_shard_and_its_first_half_preserve_source_proportions(spark):
    rows = assign_shards(mixed_source_df(spark), 10).collect()
    assert_balanced_contiguous_shards(rows, 10)
    shard_counts = Counter((row.shard, row.source) for row in rows)
    first_half_counts = Counter(
        (row.shard, row.source) for row in rows if row.slot < 250
    )
    for source, size in Counter(row.source for row in rows).items():
        for shard in range(10):
            assert abs(shard_counts[shard, source] - size / 10) <= 2
            assert abs(first_half_counts[shard, source] - size / 20) <= 2


def reference_shards(docs, n_shards: int) -> list[tuple]:
    offsets = dict(
        docs.selectExpr("source", "pmod(xxhash64(0L, source), 1048576)").collect()
    )
    rows = sort_by_seeded_hash(docs)
    seen_counts = Counter()
    sort_keys = []
    sizes = Counter(row.source for row in rows)
    for row in rows:
        fractional_rank = (
            seen_counts[row.source] + offsets[row.source] / 2**20
        ) / sizes[row.source]
        sort_keys.append((fractional_rank, row.doc_id))
        seen_counts[row.source] += 1
    shards = [[] for _ in range(n_shards)]
    for position, (_, doc_id) in enumerate(sorted(sort_keys)):
        shards[position * n_shards // len(rows)].append(doc_id)
    return [
        (n, shard, slot)
        for shard, ids in enumerate(shards)
        for slot, n in enumerate(ids)
    ]


def test_shards_match_global_sort_with_tied_fractional_ranks(spark):
    """With thousands of single-row sources, some hash to the same offset and produce ties."""
    singletons_df = spark.range(-5000, 0).selectExpr("id", "string(id) AS source")
    assert (
        singletons_df.selectExpr("pmod(xxhash64(0L, source), 1048576)")
        .distinct()
        .count()
        < 5000
    )
    docs = mixed_source_df(spark).union(singletons_df)
    assert_rows_equal(assign_shards(docs, 7).drop("source"), reference_shards(docs, 7))


def test_assignment_depends_on_seed_not_partitioning(spark, settings):
    baseline = assign_shards(mixed_source_df(spark), 10).collect()
    settings("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(
        assign_shards(mixed_source_df(spark).repartition(5), 10), baseline
    )
    assert (
        len(
            set(baseline)
            & set(assign_shards(mixed_source_df(spark), 10, seed=1).collect())
        )
        < 20
    )


def test_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded_df = assign_shards(odd_docs, 40)
    assert_columns_added(sharded_df, odd_docs, "shard", "slot")
    assert_balanced_contiguous_shards(sharded_df.collect(), 40)
    assert_rows_equal(
        sharded_df.drop("shard", "slot"), odd_docs.drop("shard", "slot").collect()
    )


def test_duplicate_rows_are_spread_across_shards_and_partitions(spark, as_if_large):
    docs = spark.range(15_000).selectExpr(
        "IF(id < 5000, 0, id) AS doc_id", "'web' AS source"
    )
    rows = (
        assign_shards(docs, 10)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_balanced_contiguous_shards(rows, 10)
    duplicate_counts = Counter(row.shard for row in rows if row.doc_id == 0)
    assert duplicate_counts.total() == 5000 and all(
        400 < duplicate_counts[shard] < 600 for shard in range(10)
    )
    assert max(Counter(row.task for row in rows).values()) < 3500


def test_writes_no_files_for_empty_tables_or_shards(spark, no_docs, tmp_path):
    empty_df = assign_shards(no_docs, 3)
    assert_rows_equal(empty_df, [])
    write_shards(empty_df, 3, f"{tmp_path}/none")
    write_shards(spark.sql("SELECT 1 AS shard, 0 AS slot"), 3, f"{tmp_path}/one")
    assert [file.parent for file in tmp_path.rglob("*.parquet")] == [
        tmp_path / "one/shard=1"
    ]


def test_writes_one_file_per_shard_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(mixed_source_df(spark), 4), 4, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    slots = [pq.read_table(file)["slot"].to_pylist() for file in files]
    assert slots == [list(range(size)) for size in (1251, 1251, 1251, 1250)]

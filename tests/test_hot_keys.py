"""Tests for operators that split hot keys across tasks, configured to trigger skew handling."""

import random
from itertools import groupby

import pytest

from ringside.operators import sequences
from ringside.operators.links import seed_urls
from ringside.operators.skew import find_hot_keys, salted_join
from tests.helpers import assert_rows_equal, get_physical_plan, create_input_df
from tests.samples import start

pytestmark = pytest.mark.usefixtures("as_if_large")


def max_partition_fraction(df):
    sizes = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "IF(id < 2000, 7, nullif(id, 2999)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    rows = [(7, "a"), (7, "b"), (2500, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(rows, "key long, n string")
    assert_rows_equal(
        salted_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    counts_df = skewed.groupBy("key").count()
    assert len(find_hot_keys(skewed, "key")) == 1
    assert max_partition_fraction(skewed.join(counts_df, "key")) > 0.66
    assert max_partition_fraction(salted_join(skewed, counts_df, "key")) < 0.25
    with pytest.raises(ValueError, match="full"):
        salted_join(skewed, counts_df, "key", "full")


def test_salt_count_scales_with_row_and_partition_counts(spark, settings):
    keys_df = spark.range(200_000).selectExpr(
        "IF(id < 60000, -1, IF(id < 60180, -2, id)) AS key"
    )
    assert list(find_hot_keys(keys_df, "key").values()) == [16]
    settings("spark.sql.shuffle.partitions", "20000")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(find_hot_keys(keys_df, "key").values()) == [16, 4096]


@pytest.mark.parametrize("partners", [10, 5_000_000])
def test_salted_join_never_broadcasts_replicated_rows(
    spark, skewed, settings, partners
):
    settings("spark.sql.shuffle.partitions", "20000")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "true")
    settings("spark.sql.autoBroadcastJoinThreshold", "10m")
    plan = get_physical_plan(
        salted_join(skewed, spark.range(partners).toDF("key"), "key")
    )
    assert ("Broadcast" in plan, "explode" in plan) == (partners == 10, partners != 10)


def test_salted_join_handles_mixed_int_and_long_keys(spark, skewed):
    assert salted_join(skewed, spark.sql("SELECT int(7) AS key"), "key").count() == 2000


@pytest.fixture(scope="module")
def history():
    choice = random.Random(3).choice
    values_by_key = {
        "flickering": [choice(["a", "a", "b", None]) for _ in range(300)],
        "steady": ["a"] * 200 + [None] * 200 + ["a"],
        "single": [None],
    }
    return [
        (key, position, value)
        for key in values_by_key
        for position, value in enumerate(values_by_key[key])
    ]


def test_with_previous_across_slice_boundaries(spark, history):
    df = spark.createDataFrame(history[::-1], "key string, at int, value string")
    expected = [
        (*row, history[n - 1][2] if row[1] else None) for n, row in enumerate(history)
    ]
    result_df = sequences.with_previous(df, ["key"], ["at"], "value")
    assert_rows_equal(result_df, expected)
    assert max_partition_fraction(result_df.filter("key = 'steady'")) < 0.7


def test_with_position_across_slice_boundaries(spark, history):
    df = spark.createDataFrame(history[::-1], "key string, at int, value string")
    result_df = sequences.with_position(df, ["key"], ["at"])
    assert_rows_equal(result_df, [(*row, row[1] + 1) for row in history])


def test_collapse_runs_across_slice_boundaries(spark, history):
    df = spark.createDataFrame(history[::-1], "key string, at int, value string")
    expected = []
    for key, rows in groupby(history, lambda row: row[0]):
        for run_number, (value, run) in enumerate(
            groupby(rows, lambda row: row[2]), start=1
        ):
            positions = [position for _, position, _ in run]
            expected.append(
                (
                    key,
                    run_number,
                    value,
                    len(positions),
                    (positions[0],),
                    (positions[-1],),
                )
            )
    assert_rows_equal(sequences.collapse_runs(df, ["key"], ["at"], "value"), expected)


def test_seed_urls_distributes_large_page_range_across_partitions(spark):
    seeds_df = seed_urls(
        create_input_df(spark, "crawl_starts", [start(n_pages=400_001)])
    )
    page_stats = seeds_df.selectExpr(
        "min(page)", "max(page)", "count(*)", "count(DISTINCT url)"
    ).first()
    assert tuple(page_stats) == (1, 400_001, 400_001, 400_001)
    assert max_partition_fraction(seeds_df) < 0.3

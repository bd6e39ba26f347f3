"""Check that sketch estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ringside.operators import sketches
from ringside.queries import analytics, cleaning, links
from ringside.schemas import RAW_FIGHT_COLUMNS
from tests.helpers import get_physical_plan, run_duckdb_query


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.fixture(scope="module")
def requests(duck):
    return [row for row in run_duckdb_query(duck, "link_targets") if row["url_key"]]


def test_approx_distinct_counts_per_column(spark, data_dir, duck):
    fights = run_duckdb_query(duck, "fights_with_nulls")
    values = {
        c: [row[c] for row in fights if row[c] is not None] for c in RAW_FIGHT_COLUMNS
    }
    actual = {
        name: counts
        for name, *counts in cleaning.approx_profile(spark, data_dir).collect()
    }
    assert actual == {
        name: [len(v), approx_count(len(set(v)))] for name, v in values.items()
    }


def test_daily_and_cumulative_distinct_link_counts(spark, data_dir, requests):
    daily_keys = defaultdict(list)
    cumulative_keys = defaultdict(set)
    expected = {}
    for row in requests:
        daily_keys[row["url_key"].split("/")[2], row["found_at"].date()].append(
            row["url_key"]
        )
    for (host, day), url_keys in sorted(daily_keys.items()):
        cumulative_keys[host].update(url_keys)
        expected[host, day] = [
            len(url_keys),
            approx_count(len(set(url_keys))),
            approx_count(len(cumulative_keys[host])),
        ]
    estimates = links.approx_distinct_links(spark, data_dir).collect()
    assert {(host, day): counts for host, day, *counts in estimates} == expected


def test_frequent_links(spark, data_dir, requests):
    counts = Counter(row["url_key"] for row in requests)
    total = len(requests)
    estimates = dict(links.frequent_links(spark, data_dir).collect())
    assert {key for key, n in counts.items() if n >= 0.005 * total} <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * total
            and abs(estimate - counts[key]) <= 0.001 * total
        )


def test_bloom_filter_finds_unseen_links(spark, data_dir, duck):
    unseen = {row["url_key"] for row in run_duckdb_query(duck, "unseen_links")}
    actual = [key for (key,) in links.approx_unseen_links(spark, data_dir).collect()]
    assert len(actual) == len(unseen.intersection(actual))
    assert len(unseen) - len(actual) <= max(3, 0.02 * len(unseen))


def test_strike_quantiles(spark, data_dir, duck):
    landed_by_method = defaultdict(list)
    for bout in run_duckdb_query(duck, "fighter_bouts"):
        if bout["sig_landed"] is not None:
            landed_by_method[bout["method"] or "Unknown"].append(bout["sig_landed"])
    estimates = analytics.approx_strike_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(landed_by_method)
    for method, percentile, n, value in estimates:
        values = sorted(landed_by_method[method])
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert n == len(values)
        assert any(abs(rank - n * percentile / 100) <= 0.01 * n + 1 for rank in ranks)


def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    value_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 120 = 1 THEN -2 ELSE id END"
    df = spark.range(600_000).selectExpr(f"string({value_expr}) AS value")
    assert sketches.approx_profile(df).first().n_distinct == approx_count(395_002)
    frequent_counts = dict(sketches.frequent_values(df, "value", 0.005).collect())
    assert frequent_counts == pytest.approx({"-1": 200_000, "-2": 5_000}, abs=300)

    filter_path = str(tmp_path / "filter")
    sketches.save_bloom_filter(df, "value", filter_path)
    assert sketches.drop_probable_members(df, "value", filter_path).isEmpty()
    unseen_df = spark.range(100_000).selectExpr("'x' || id AS value")
    assert (
        sketches.drop_probable_members(unseen_df, "value", filter_path).count() > 99_800
    )


def test_large_bloom_filter_join_shuffles_values_once(spark, tmp_path, as_if_large):
    values_df = spark.range(6000).selectExpr("string(id % 2000) AS value")
    sketches.save_bloom_filter(values_df.filter("value < 1000"), "value", str(tmp_path))
    unseen_df = sketches.drop_probable_members(values_df, "value", str(tmp_path))
    assert get_physical_plan(unseen_df).count("Exchange") == 2
    actual = [int(value) for (value,) in unseen_df.collect()]
    assert min(actual) >= 1000 and 990 < len(actual) == len(set(actual))

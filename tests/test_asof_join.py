import random
from collections import Counter

import pytest

from ringside import cli
from ringside.operators.sequences import asof_join
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import make_fetch, make_link

ROWS = "key string, at int, n int"
HISTORY = "key string, at int, state string"


@pytest.mark.parametrize(
    "strict, forward", [(False, False), (False, True), (True, True)]
)
def test_asof_join_matches_nested_loop_in_both_directions(
    spark, as_if_large, strict, forward
):
    rng = random.Random(3)
    rows = [(rng.choice([*"abbcd", None]), rng.randrange(60), n) for n in range(600)]
    rows += (
        [("b", 30, n) for n in range(600)]
        + rows[:10]
        + [("a", None, 0), (None, None, 0)]
    )
    history = [("a", ts, None if ts % 2 else str(ts)) for ts in range(5, 50, 3)]
    history += [
        ("b", 2, "early"),
        ("b", 30, "tied"),
        ("b", 58, "late"),
        ("d", 99, "last"),
    ]
    invalid_history = [(None, 20, "no key"), ("a", None, "no time")]

    def get_expected_state(key: str | None, ts: int | None) -> str | None:
        candidates = [
            (history_ts - ts, s)
            for k, history_ts, s in history
            if k == key and ts is not None
        ]
        gaps = [(gap if forward else -gap, s) for gap, s in candidates]
        return min((pair for pair in gaps if pair[0] >= strict), default=(0, None))[1]

    input_dfs = spark.createDataFrame(rows, ROWS), spark.createDataFrame(
        history + invalid_history, HISTORY
    )
    joined_df = asof_join(*input_dfs, ["key"], "at", strict, forward)
    actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, get_expected_state(*row[:2])) for row in rows
    )
    assert max(Counter(row.task for row in actual).values()) < 300


def test_link_freshness_joins_previous_and_next_fetch(spark, tmp_path, written_plans):
    fetches = [
        make_fetch(1, "/a", "", 1),
        make_fetch(2, "/a", None, 1, status=503),
        make_fetch(3, "/a#x", "", 4),
    ]
    links = [make_link(hours, "/a", hours=hours) for hours in (0, 1, 6)]
    links += [make_link(7, "/never"), make_link(8, "mailto:x"), links[0]]
    folder = append_input_tables(
        spark, tmp_path, fetched_pages=fetches * 2, found_links=links
    )
    written_plans.clear()
    cli.main(["link-freshness", folder, folder])
    assert not any("html" in plan for plan in written_plans)
    assert_rows_equal(
        spark.read.parquet(f"{folder}/link_freshness").drop("url_key", "found_at"),
        [
            (0, None, None, None, 2, 503, 3600),
            (1, 2, 503, 0, 3, 200, 3 * 3600),
            (6, 3, 200, 2 * 3600, None, None, None),
            (7, *[None] * 6),
        ],
    )

import random
from collections import Counter

import pytest

from ringside.operators.intervals import min_valid_value
from ringside.operators.sequences import asof_join
from ringside.plans import jobs, layout
from tests import plain
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import (
    SITE_URL,
    make_event_page,
    make_fetch,
    make_fight,
    make_fight_page,
)


def reference_update_feed(fetches: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Build the expected feed and rejects with a point-in-time log scan for each fight fetch."""
    usable = {row["fetch_id"]: row for row in fetches if plain.is_usable(row)}.values()
    events = [
        row for row in usable if plain.has_kind(plain.url_key(row["url"]), "event")
    ]
    event_headers = {}
    for event in events:
        page = plain.parse_page(event["html"])
        header = page.values(layout.EVENT_HEADER)
        for _, url in page.links(layout.WON_FIGHT_LINKS.selector, event["url"]):
            event_headers[event["fetch_id"], plain.url_key(url)] = (
                None not in header.values() and header
            )
    feed, rejects = [], []
    for row in usable:
        if not plain.has_kind(key := plain.url_key(row["url"]), "fight"):
            continue
        values = plain.parse_page(row["html"]).values(layout.CLEANER_VALUES)
        events_as_of = plain.latest_fetches(
            e for e in events if e["fetched_at"] <= row["fetched_at"]
        )
        linking_events = [
            (k, e["fetch_id"])
            for k, e in events_as_of.items()
            if event_headers.get((e["fetch_id"], key))
        ]
        if missing_fields := plain.find_missing_fields(values, layout.CLEANER_VALUES):
            rejects.append((row["fetch_id"], f"absent: {', '.join(missing_fields)}"))
        elif not linking_events:
            rejects.append((row["fetch_id"], "no event"))
        else:
            event = dict(zip(("event_key", "event_fetch_id"), min(linking_events)))
            metadata = {
                "update_id": row["fetch_id"],
                "scraped_at": row["fetched_at"],
                "fight_link": key,
            }
            feed.append(
                metadata | event_headers[event["event_fetch_id"], key] | values | event
            )
    return feed, rejects


def make_polling_fetches() -> list[dict]:
    """Generate fetches of changing events with many timestamp ties, skewed to one event and one fight."""
    rng, rows = random.Random(0), []
    for n in range(-1, -400, -1):
        hours = rng.randrange(40)
        status = rng.choice([200] * 9 + [503])
        if n % 2:
            fight_paths = [f"/fight/p{k}" for k in rng.choices(range(5), k=2)]
            html = make_event_page(
                *fight_paths, location=rng.choice([f"Town {n}"] * 4 + [None])
            )
            rows.append(
                make_fetch(
                    n, f"/event/p{rng.choice('0111123')}", html, hours, status=status
                )
            )
        else:
            html = make_fight_page(cells=rng.choice([9] * 9 + [5]))
            rows.append(
                make_fetch(
                    n, f"/fight/p{rng.choice('0001235')}", html, hours, status=status
                )
            )
    return rows + rows[:20]


def test_update_feed_matches_reference_and_can_be_upserted(spark, tables, tmp_path):
    fetches = tables["fetched_pages"] + make_polling_fetches()
    base_dir = append_input_tables(
        spark,
        tmp_path,
        fetched_pages=fetches,
        raw_fights=[make_fight(f"{SITE_URL}/fight/p0")],
    )
    feed, rejects = reference_update_feed(fetches)
    assert_rows_equal(jobs.run_update_feed(spark, base_dir, base_dir), feed)
    assert_rows_equal(
        spark.read.parquet(f"{base_dir}/set_aside").select("fetch_id", "reason"),
        rejects,
    )

    sorted_feed = sorted(feed, key=lambda row: (row["scraped_at"], row["update_id"]))
    merged = jobs.run_upsert(spark, base_dir, f"{base_dir}/store").select(
        "fight_link", "update_id"
    )
    assert_rows_equal(
        merged, {row["fight_link"]: row["update_id"] for row in sorted_feed}.items()
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_matches_reference_and_splits_skewed_timestamp_across_partitions(
    spark, as_if_large, strict
):
    rng = random.Random(1)
    rows = [(rng.choice("abbcd"), rng.randrange(60), n) for n in range(600)]
    rows += [("b", 30, n) for n in range(600)] + rows[:10]
    history = [("a", ts, None if ts % 2 else str(ts)) for ts in range(5, 60, 3)]
    history += [
        ("b", 2, "early"),
        ("b", 30, "tied"),
        ("d", 99, "late"),
        ("e", 0, "unasked"),
    ]
    joined = asof_join(
        spark.createDataFrame(rows, "key string, at int, n int"),
        spark.createDataFrame(history, "key string, at int, state string"),
        ["key"],
        "at",
        strict,
    )

    def get_state_as_of(key: str, ts: int) -> str | None:
        return [
            None,
            *(
                s
                for k, valid_from, s in history
                if k == key and valid_from <= ts - strict
            ),
        ][-1]

    actual = joined.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:4] for row in actual) == Counter(
        (*row, get_state_as_of(*row[:2])) for row in rows
    )
    assert max(Counter(row.task for row in actual).values()) < 300


def test_min_valid_value_handles_many_overlapping_intervals(spark, as_if_large):
    rng = random.Random(2)
    lookups = [(rng.choice("aaaab"), rng.randrange(-20, 3000)) for _ in range(1500)]
    starts = [(rng.choice("aaaabc"), rng.randrange(3000)) for _ in range(1500)]
    intervals = [
        (k, ts, ts + int(2 ** rng.uniform(-1, 9)), rng.random()) for k, ts in starts
    ]
    intervals.append(("a", 2900, None, 0.0))
    expected = {}
    for key, ts in lookups:
        if valid := [
            v
            for k, start, end, v in intervals
            if k == key and start <= ts and (end is None or ts < end)
        ]:
            expected[key, ts] = min(valid)
    actual = min_valid_value(
        spark.createDataFrame(lookups, "key string, at int"),
        spark.createDataFrame(
            intervals, "key string, valid_from int, valid_to int, value double"
        ),
        "key",
        "at",
    )
    assert_rows_equal(actual, [(*lookup, value) for lookup, value in expected.items()])

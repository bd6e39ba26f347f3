"""Tests against hand-computed results for a few synthetic fights and fetches."""

from datetime import date, timedelta

import pytest

from ringside.plans import jobs
from ringside.queries import analytics, links, pages
from ringside.schemas import RAW_FIGHT_COLUMNS
from tests import samples
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import (
    SITE_URL,
    START_TIME,
    make_fetch,
    make_fight,
    make_link,
    update,
)

ANN, BO, CY = "Ann Alder", "Bo Birch", "Cy Cedar"


def may_date(day: int) -> date:
    return date(2020, 5, day)


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    """Write a season where Ann beats Bo and Cy, Bo beats Cy and then Ann, and one malformed fight has no date."""
    fights = [
        make_fight("1", date="May 1, 2020"),
        make_fight(
            "2",
            date="May 3, 2020",
            name_2=CY,
            method="Submission",
            round="1",
            time="0:30",
        ),
        make_fight(
            "3", date="May 6, 2020", name_1=BO, name_2=CY, time_format="2 Rnd (10-5)"
        ),
        make_fight(
            "4",
            date="May 10, 2020",
            win_loss_1="L",
            win_loss_2="W",
            method="DQ",
            referee=None,
        ),
        make_fight(
            "5",
            date="TBD",
            location="Port, Land",
            time="5:01",
            win_loss_2="W",
            sig_leg_1="5",
        ),
    ]
    overturned = update(1, 0, "4", date="May 10, 2020")
    input_dir = tmp_path_factory.mktemp("season")
    return append_input_tables(
        spark, input_dir, raw_fights=fights, fight_updates=[overturned]
    )


def test_durations(spark, season):
    expected = [
        ("1", 900, 390),
        ("2", 900, 30),
        ("3", 900, 690),
        ("4", 900, 390),
        ("5", 900, None),
    ]
    assert_rows_equal(analytics.fight_durations(spark, season), expected)


def test_violations(spark, season):
    rules = ("no_date", "bad_outcome", "bad_clock", "targets_mismatch")
    # The second fight lasted 30 seconds, but has 65 seconds of control time.
    expected = [("2", "control_out_of_range"), *(("5", rule) for rule in rules)]
    assert_rows_equal(analytics.validate_fights(spark, season), expected)


def test_win_streaks(spark, season):
    expected = [
        (ANN, 2, may_date(1), may_date(3), 0),
        (BO, 2, may_date(6), may_date(10), 2),
        (CY, 0, None, None, 0),
    ]
    assert_rows_equal(analytics.win_streaks(spark, season), expected)


def test_prefight_form(spark, season):
    assert_rows_equal(
        analytics.prefight_form(spark, season).filter(f"fighter = '{BO}'"),
        [
            ("1", 2, BO, may_date(1), 0, 0, 0, 0, 0, 0, 0, None),
            ("3", 1, BO, may_date(6), 1, 0, 1, 0, 3, 6, 0, 5),
            ("4", 2, BO, may_date(10), 2, 1, 1, 1, 9, 9, 65, 4),
        ],
    )


def test_common_opponents(spark, season, as_if_large):
    expected = [(fight_link, *[0] * 7) for fight_link in "12"]
    expected += [("3", 1, 1, 0, 1, 1, 0, 1), ("4", 1, 1, 1, 0, 1, 1, 0)]
    assert_rows_equal(analytics.common_opponents(spark, season), expected)


def test_referee_stats(spark, season):
    expected = [("Ref One", 4, 4, 1.0, 390.0), ("Unknown", 1, 0, 0.0, None)]
    assert_rows_equal(analytics.referee_stats(spark, season), expected)


def test_location_rollup(spark, season):
    assert_rows_equal(
        analytics.location_rollup(spark, season),
        [
            ("location", "Town, Shire, Land", 4, 4, 3, 4),
            ("location", "Port, Land", 0, 1, 2, 1),
            ("country", "Land", 4, 5, 3, 5),
            ("all", "All", 4, 5, 3, 5),
        ],
    )


def test_correction_impact(spark, season):
    assert_rows_equal(
        analytics.correction_impact(spark, season),
        [
            (ANN, 4, 4, 3, 4, 1, 0, 1516.0, 1548.0),
            (BO, 4, 4, 3, 2, 1, 2, 1516.0, 1484.0),
            (CY, 2, 2, 0, 0, 2, 2, 1468.0, 1468.0),
        ],
    )


def test_fight_history(spark, tmp_path):
    updates = [
        update(3, 2, referee="N/A"),
        update(1, 0),
        update(2, 1, kd_1=" 1 "),
        update(1, 0),
    ]
    history = analytics.fight_history(
        spark, append_input_tables(spark, tmp_path, fight_updates=updates)
    )
    assert_rows_equal(
        history, [("f", 3, START_TIME + timedelta(hours=2), "referee", "Ref One", None)]
    )


def test_page_versions_and_change_rates(spark, tmp_path):
    fetches = [
        make_fetch(n, "/p", html, 24 * n)
        for n, html in enumerate(["a", None, "a", "b", "a"])
    ]
    input_dir = append_input_tables(spark, tmp_path, fetched_pages=fetches)
    days = [fetch["fetched_at"] for fetch in fetches]
    assert_rows_equal(
        pages.page_versions(spark, input_dir).drop("url_key"),
        [
            (1, 0, days[0], days[3], 2),
            (2, 3, days[3], days[4], 1),
            (3, 4, days[4], None, 1),
        ],
    )
    # Two of three intervals had a change, so the rate is ln(3.5 / 1.5) per mean interval of 4/3 days.
    rates = pages.page_change_rates(spark, input_dir).drop("url_key")
    assert_rows_equal(rates, [(4, 2, 4.0, 0.6354733952904028)])


def test_deduplicates_links_by_url_key(spark, tmp_path):
    found_links = [
        make_link(1, f"{SITE_URL}/x", None),
        make_link(2, "x#top", f"{SITE_URL}/b"),
        make_link(3, "x", f"{SITE_URL}/c"),
    ]
    requests = links.dedup_links(
        spark, append_input_tables(spark, tmp_path, found_links=found_links * 2)
    )
    assert_rows_equal(
        requests, [(f"{SITE_URL}/x", f"{SITE_URL}/x#top", 2, f"{SITE_URL}/b", 0, 3)]
    )


def test_plan_next_crawl(spark, tmp_path, as_if_large):
    event_paths = ("/event/bare", "/event/none", "/event/gone", "/event/busy")
    fetches = [
        make_fetch(1, "/events?page=1", samples.make_listing_page(*event_paths)),
        make_fetch(2, "/events?page=1", None, 1, status=503),
        make_fetch(3, "/event/bare", ""),
        make_fetch(4, "/event/gone", None, status=404),
        make_fetch(5, "/event/busy", ""),
        make_fetch(6, "/event/busy", None, 1, status=None),
        make_fetch(7, "/go/1", None, status=302, redirect_to="/moved"),
    ]
    hrefs = ("/a", "/b", "/b", "/moved", "/event/gone", "http://other.example:81/")
    found_links = [make_link(n, href) for n, href in enumerate(hrefs)] * 2
    seeds = [samples.start(n_pages=2)]
    input_dir = append_input_tables(
        spark,
        tmp_path,
        crawl_starts=seeds,
        fetched_pages=fetches,
        found_links=found_links,
    )
    queue = [
        ("/events?page=1", "seed", 0),
        ("/events?page=2", "seed", 0),
        ("/event/busy", "retry", 0),
        ("/event/bare", "incomplete", 0),
        ("/event/none", "missing", 0),
        ("/moved", "redirect", 1),
        ("/b", "new", 2),
        ("/a", "new", 1),
    ]
    expected = [
        (SITE_URL + path, "ring.example", *fields, n)
        for n, (path, *fields) in enumerate(queue, 1)
    ]
    expected += [("http://other.example:81/", "other.example:81", "new", 1, 1)]
    assert_rows_equal(links.plan_next_crawl(spark, input_dir), expected)


def test_consolidates_sources_into_master_table(spark, tmp_path):
    fetches = [
        make_fetch(1, "/events?page=1", samples.make_listing_page("/event/1")),
        make_fetch(2, "/event/1", samples.make_event_page("/fight/1")),
        make_fetch(3, "/fight/1", samples.make_fight_page()),
    ]
    csv_fights = [
        make_fight("b", name_2="Lost"),
        make_fight("c", name_2=CY),
        make_fight("u1", date=None),
    ]
    content = samples.make_csv_text(
        RAW_FIGHT_COLUMNS, *csv_fights, make_fight("u2", date=None), make_fight("NA")
    )
    base_dir = append_input_tables(
        spark,
        tmp_path,
        crawl_starts=[samples.start()],
        fetched_pages=fetches,
        raw_fights=[
            make_fight("a", name_1=BO, name_2=ANN),
            make_fight("b"),
            make_fight("d", name_2=CY),
        ],
        fight_updates=[update(1, 0, "b", name_2=CY)],
        csv_files=[{"file_id": 1, "file_path": "run.csv", "content": content}],
        backfill_fights=[
            make_fight("e", date="May 1, 2005"),
            *(make_fight("x", kd_1=n) for n in "01"),
        ],
    )
    master = jobs.run_consolidate(spark, base_dir, base_dir).select(
        "fight_link", "source", "n_links"
    )
    unmerged = [("u1", "files", 1), ("u2", "files", 1), ("e", "backfill", 1)]
    assert_rows_equal(
        master, [(f"{SITE_URL}/fight/1", "pages", 2), ("b", "archive", 3), *unmerged]
    )
    merged = [
        ("a", "archive", f"{SITE_URL}/fight/1"),
        ("c", "files", "b"),
        ("d", "archive", "b"),
    ]
    assert_rows_equal(spark.read.parquet(f"{base_dir}/merged_links"), merged)
    quarantine = spark.read.parquet(f"{base_dir}/quarantine").select(
        "fight_link", "source"
    )
    assert_rows_equal(
        quarantine, [(None, "files"), ("x", "backfill"), ("x", "backfill")]
    )

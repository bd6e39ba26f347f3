"""Test the HTML selectors against a synthetic page with a distinct value in every field."""

from datetime import date

import pytest

from ringside.queries import harvest, pages
from tests import samples
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import SITE_URL, make_fetch

EVENT_HTML = """<ul>
  <li class="b-list__box-list-item"> <i>Date:</i> July 04, 2021 </li>
  <li class="b-list__box-list-item"> <i>Location:</i> Port, Isle </li>
  <li class="b-list__box-list-item"> <i>Attendance:</i> 900 </li></ul>
  <a class="b-flag b-flag_style_green" href="/fight/1">win</a>"""

FIGHT_HTML = """<html><body><section><div><div>
  <div>
    <div class="b-fight-details__person"><i class="b-fight-details__person-status"> W </i>
      <h3><a href="/fighter/ann">Ann Alder</a></h3>
      <p class="b-fight-details__person-title">Axe</p></div>
    <div class="b-fight-details__person"><i class="b-fight-details__person-status"> L </i>
      <h3><a href="/fighter/bo">Bo Birch</a></h3>
      <p class="b-fight-details__person-title">Bee</p></div>
  </div>
  <div class="b-fight-details__content">
    <p><i class="b-fight-details__text-item_first"> <i>Method:</i> <i> Submission </i> </i>
      <i> <i>Round:</i> 4 </i> <i> <i>Time:</i> 3:21 </i>
      <i> <i>Time format:</i> 5 Rnd (5-5-5-5-5) </i>
      <i> <i>Referee:</i> <span> Ref One </span> </i></p>
    <p> <i>Details:</i> Armbar </p>
  </div>
  <section></section>
  <section><table><tbody><tr>
    <td><p>Ann</p><p>Bo</p></td>
    <td><p>2</p><p>1</p></td>
    <td><p>60 of 91</p><p>35 of 72</p></td>
    <td><p>65%</p><p>48%</p></td>
    <td><p>80 of 115</p><p>44 of 83</p></td>
    <td><p>30 of 50</p><p>19 of 41</p></td>
    <td><p>20 of 27</p><p>9 of 18</p></td>
    <td><p>10 of 14</p><p>7 of 13</p></td>
    <td><p>6:05</p><p>0:47</p></td>
  </tr></tbody></table></section>
  <section><table><tbody>
    <tr><td>1</td><td><p>11 of 21</p><p>12 of 22</p></td></tr>
  </tbody></table></section>
</div></div></section></body></html>"""

EXPECTED_PARTICIPANTS = {
    **{
        "name_1": "Ann Alder",
        "name_2": "Bo Birch",
        "stage_name_1": "Axe",
        "stage_name_2": "Bee",
    },
    **{"win_loss_1": "W", "win_loss_2": "L"},
}
EXPECTED_RESULT = {
    **{
        "method": "Submission",
        "round": "4",
        "time": "3:21",
        "time_format": "5 Rnd (5-5-5-5-5)",
    },
    **{"referee": "Ref One", "details": "Armbar"},
}
EXPECTED_TOTALS = {
    **{"kd_1": "2", "kd_2": "1", "sig_str_1": "60 of 91", "sig_str_2": "35 of 72"},
    **{"total_str_1": "80 of 115", "total_str_2": "44 of 83"},
}


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    fetches = [
        make_fetch(1, "/events?page=1", samples.make_listing_page("/event/1")),
        make_fetch(2, "/event/1", EVENT_HTML),
        make_fetch(3, "/fight/1", FIGHT_HTML),
    ]
    input_dir = tmp_path_factory.mktemp("site")
    return append_input_tables(
        spark, input_dir, crawl_starts=[samples.start()], fetched_pages=fetches
    )


@pytest.mark.parametrize(
    "query, values",
    [
        (pages.fight_participants, EXPECTED_PARTICIPANTS),
        (pages.fight_results, EXPECTED_RESULT),
        (pages.fight_totals, EXPECTED_TOTALS),
    ],
)
def test_extracts_fight_page_fields(spark, site, query, values):
    assert_rows_equal(query(spark, site), [{"url_key": f"{SITE_URL}/fight/1"} | values])


def test_extracts_strikes_by_round(spark, site):
    rounds_df = pages.extract_table_cells(spark, site).select(
        "round", "sig_str_1", "sig_str_2"
    )
    assert_rows_equal(rounds_df, [("1", "11 of 21", "12 of 22")])


def test_pages_to_clean_fights_populates_all_columns(spark, site):
    event_fields = {
        "fight_link": f"{SITE_URL}/fight/1",
        "date": date(2021, 7, 4),
        "location": "Port, Isle",
    }
    typed_fields = {
        **{"round": 4, "kd_1": 2, "kd_2": 1, "sig_head_1": 30, "sig_head_2": 19},
        **{"sig_body_1": 20, "sig_body_2": 9, "sig_leg_1": 10, "sig_leg_2": 7},
        **{"ctrl_1": "6:05", "ctrl_2": "0:47"},
        **{"total_sig_strikes_1": 60, "total_sig_strikes_2": 35},
        **{"ctrl_1_seconds": 365, "ctrl_2_seconds": 47},
    }
    expected = (
        event_fields
        | EXPECTED_RESULT
        | EXPECTED_PARTICIPANTS
        | EXPECTED_TOTALS
        | typed_fields
    )
    assert_rows_equal(harvest.pages_to_clean_fights(spark, site), [expected])


def test_harvest_fighters_reconciles_fights_with_profiles(spark, tmp_path):
    profile_html = samples.make_event_page(
        "/fight/1", "/fight/1#x", "/fight/4", "x:", drawn=["/fight/9"]
    )
    same_name_html = FIGHT_HTML.replace("Ann Alder", " Ann<!-- x --> Alder").replace(
        "er/bo", "er/b2"
    )
    missing_name_html = FIGHT_HTML.replace('ann">Ann Alder', 'cy">').replace(
        "/fighter/bo", "x:"
    )
    fetches = [
        make_fetch(1, "/fight/1", FIGHT_HTML),
        make_fetch(2, "/fight/2", same_name_html),
        make_fetch(
            3,
            "/fight/3",
            FIGHT_HTML.replace("Ann Alder", "ANN").replace("Bo Birch", "Bo B"),
        ),
        make_fetch(4, "/fight/4", FIGHT_HTML),
        make_fetch(5, "/fight/4", missing_name_html, 1),
        make_fetch(6, "/fighter/ann", profile_html),
        make_fetch(7, "/fighter/bo", ""),
        make_fetch(8, "/other", FIGHT_HTML),
    ]
    fighters_df = harvest.harvest_fighters(
        spark, append_input_tables(spark, tmp_path, fetched_pages=fetches * 2)
    )
    assert fighters_df.columns == [
        "fighter_key",
        "name",
        "n_fights",
        "n_listed",
        "n_missing",
    ]
    assert_rows_equal(
        fighters_df,
        [
            (f"{SITE_URL}/fighter/ann", "Ann Alder", 3, 3, 2),
            (f"{SITE_URL}/fighter/bo", "Bo B", 2, 0, 0),
            (f"{SITE_URL}/fighter/b2", "Bo Birch", 1, None, None),
            (f"{SITE_URL}/fighter/cy", None, 1, None, None),
        ],
    )

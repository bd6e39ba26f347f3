"""Tests for shuffle size, which determines job runtime and disk usage on large tables."""

import pytest

from ringside.analytics.identities import resolve_fighter_identities
from ringside.operators.columns import derive
from ringside.operators.graphs import page_rank
from ringside.operators.versions import conflicting_rows, consistent_rows
from ringside.plans.master import consolidate
from ringside.plans.publish import updated_fights
from ringside.plans.wrangle import clean_fights
from ringside.workspace import materialize
from tests.helpers import assert_rows_equal, create_input_df
from tests.samples import make_fight


@pytest.fixture(autouse=True)
def small_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "8k")


def incompressible_text_sql(n_bytes: int, seed: str = "id") -> str:
    """Return a SQL expression for text that shuffle compression cannot shrink."""
    parts = (
        f"transform(sequence(1, {n_bytes // 64}), n -> sha2({seed} || ' ' || n, 256))"
    )
    return f"array_join({parts}, '')"


def materialize_fights(spark, n_rows: int, **columns: str):
    template_df = clean_fights(
        create_input_df(spark, "raw_fights", [make_fight("link")]).coalesce(1)
    )
    replicated_df = derive(template_df, id=f"explode(sequence(1, {n_rows}))")
    return materialize(derive(replicated_df, **columns).drop("id"), "fights")


def test_consolidation_shuffles_full_rows_only_once(spark, shuffled_bytes):
    columns = {
        "fight_link": "string(id)",
        "name_1": "string(id % 1999)",
        "details": incompressible_text_sql(4096),
    }
    fights = materialize_fights(spark, 2000, **columns)
    archive = updated_fights(
        consistent_rows(fights, "fight_link"),
        create_input_df(spark, "fight_updates", []),
    )
    master, merged = consolidate(
        {"pages": fights.filter("fight_link = '2000'"), "archive": archive}
    )
    counts = master.groupBy("source", "n_links").count()
    assert_rows_equal(counts, [("pages", 2, 1), ("archive", 1, 1998)])
    assert_rows_equal(merged, [("1", "archive", "2000")])
    assert_rows_equal(conflicting_rows(fights, "fight_link"), [])
    assert 0 < shuffled_bytes() < 1.5 * 2000 * 4096


def test_page_rank_does_not_shuffle_node_names_every_iteration(spark, shuffled_bytes):
    endpoints = (
        f"{incompressible_text_sql(1024)} AS src",
        f"{incompressible_text_sql(1024, 'string((id + 1) % 1000)')} AS dst",
    )
    cycle_edges = materialize(spark.range(1000).selectExpr(*endpoints), "edges")
    scores = page_rank(cycle_edges.selectExpr("src AS node"), cycle_edges)
    assert [row.score for row in scores.collect()] == pytest.approx(
        [0.001] * 1000, rel=1e-3
    )
    assert 0 < shuffled_bytes() < 14 * 1000 * 1024


def test_identity_resolution_does_not_shuffle_unambiguous_names_per_attribute(
    spark, shuffled_bytes
):
    names = {"name_1": "md5(string(id % 500))", "name_2": "md5(string(id % 499 + 500))"}
    fights = materialize_fights(
        spark,
        2000,
        fight_link=incompressible_text_sql(4096),
        date="date_add(DATE '2000-01-01', id)",
        stage_name_1="'Axe'",
        stage_name_2="'Bee'",
        **names,
    )
    identities = resolve_fighter_identities(fights).collect()
    assert (
        len(identities) == 4000 and len({row.fighter_id for row in identities}) == 999
    )
    assert 0 < shuffled_bytes() < 4 * 4000 * 4096

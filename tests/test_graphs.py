import random
from collections import Counter, defaultdict

import pytest

from ringside.analytics.ratings import fighter_elo
from ringside.operators import graphs
from ringside.plans.publish import published_fights
from ringside.queries import analytics
from ringside.sources.change_log import ChangeLog
from tests import plain
from tests.helpers import assert_rows_equal, run_duckdb_query, create_input_df
from tests.samples import make_fight


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src long, dst long")


@pytest.fixture(scope="module")
def bouts(duck):
    rows = run_duckdb_query(duck, "fighter_bouts")
    results = {(row["fight_link"], row["side"]): row["result"] for row in rows}
    for row in rows:
        row["results"] = (row["result"], results[row["fight_link"], 3 - row["side"]])
    return rows


def test_shortest_depths_handles_long_chain_with_cycles(spark):
    edges = [(n, n + 1) for n in range(12)] + [(0, 0), (5, 1), (2, 4), (2, 4), (99, 3)]
    start_nodes_df = spark.sql("SELECT 0L AS node")
    result_df = graphs.shortest_depths(
        create_edges_df(spark, edges), start_nodes_df, block_edges=4
    )
    assert_rows_equal(result_df, plain.bfs_depths(edges, [0]).items())


def test_shortest_depths_handles_multi_block_hub_and_empty_edges(spark):
    randrange = random.Random(4).randrange
    edges = [(50, n) for n in range(100, 300)] + [
        (randrange(400), randrange(400)) for _ in range(300)
    ]
    start_nodes_df = spark.sql("SELECT explode(array(50L, 50L, -1L, 999L)) AS node")
    for edge_list in (edges, []):
        result_df = graphs.shortest_depths(
            create_edges_df(spark, edge_list), start_nodes_df, block_edges=60
        )
        assert_rows_equal(result_df, plain.bfs_depths(edge_list, [50, -1, 999]).items())


def test_shortest_depths_converges_quickly_on_deep_pagination(spark, monkeypatch):
    pages = [f"site/events?page={n}" for n in range(600)]
    edges = [
        *zip(pages, pages[1:]),
        *zip(pages[1:], pages),
        *((page, pages[0]) for page in pages),
    ]
    edges += [(page, f"site/event/{n}") for n, page in enumerate(pages)]
    edges += [(f"site/event/{n // 12}", f"site/fight/{n % 7000}") for n in range(7200)]
    commits, original_commit = [], ChangeLog.commit
    monkeypatch.setattr(
        ChangeLog, "commit", lambda *args: commits.append(1) or original_commit(*args)
    )
    edges_df = spark.createDataFrame(edges, "src string, dst string")
    start_nodes_df = spark.sql(f"SELECT '{pages[0]}' AS node")
    result_df = graphs.shortest_depths(edges_df, start_nodes_df, block_edges=1200)
    assert_rows_equal(result_df, plain.bfs_depths(edges, pages[:1]).items())
    assert len(commits) < 20


def test_shortest_depths_excludes_sink_nodes_from_block_lookups(spark, monkeypatch):
    edges = [(n, n + 1) for n in range(20)] + [(n % 20, 1000 + n) for n in range(5000)]
    lookups, original_look_up = [], ChangeLog.look_up
    monkeypatch.setattr(
        ChangeLog,
        "look_up",
        lambda *args: lookups.append(original_look_up(*args)) or lookups[-1],
    )
    result_df = graphs.shortest_depths(
        create_edges_df(spark, edges), spark.sql("SELECT 0L AS node"), 500
    )
    assert_rows_equal(result_df, plain.bfs_depths(edges, [0]).items())
    assert max(lookup_df.count() for lookup_df in lookups) <= 20


def test_resolve_chains_handles_shared_terminal_node(spark, as_if_large):
    edges = [(n, 1) for n in range(10, 60)] + [(1, 2), (2, 3), (9, 10), (7, 8), (8, 7)]
    expected = [(n, 3, 3) for n in range(10, 60)] + [(1, 3, 2), (2, 3, 1)]
    expected += [(n, None, None) for n in (7, 8, 9)]
    assert_rows_equal(
        graphs.resolve_chains(create_edges_df(spark, edges), max_hops=3), expected
    )


def test_connected_components_handles_hub_chain_and_self_loop(spark, as_if_large):
    edges = (
        [(500, n) for n in range(100, 200)]
        + [(n, n + 1) for n in range(40)]
        + [(77, 77)]
    )
    assert_rows_equal(
        graphs.connected_components(create_edges_df(spark, edges)),
        plain.connected_components(edges),
    )


def test_page_rank_handles_hub_cycle_and_isolated_node(spark, as_if_large):
    randrange = random.Random(5).randrange
    edges = [(0, n) for n in range(40)] + [
        (randrange(40), randrange(40)) for _ in range(60)
    ]
    edges += [(50, 51), (51, 50), (3, 50), (3, 50)]
    result_df = graphs.page_rank(
        spark.range(53).toDF("node"), create_edges_df(spark, edges)
    )
    assert dict(result_df.collect()) == pytest.approx(
        plain.page_rank(range(53), edges), rel=1e-3
    )


def test_fighter_components_match_reference(spark, data_dir, bouts):
    expected = plain.connected_components(
        (bout["fighter"], bout["opponent"]) for bout in bouts
    )
    assert_rows_equal(analytics.fighter_components(spark, data_dir), expected)


def test_fighter_win_rank_matches_reference(spark, data_dir, bouts):
    loss_edges = [
        (row["fighter"], row["opponent"])
        for row in bouts
        if row["results"] == ("L", "W")
    ]
    expected = plain.page_rank({bout["fighter"] for bout in bouts}, loss_edges)
    scores = dict(analytics.fighter_win_rank(spark, data_dir).collect())
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_fighter_elo_matches_reference(spark, data_dir, bouts):
    scores = {("W", "L"): 1, ("D", "D"): 0.5, ("L", "W"): 0}
    rated_bouts = [bout for bout in bouts if bout["date"] and bout["results"] in scores]
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for year in sorted({bout["date"].year for bout in rated_bouts}):
        prior_ratings, bout_counts = ratings.copy(), Counter()
        for bout in (bout for bout in rated_bouts if bout["date"].year == year):
            expected_score = 1 / (
                1
                + 10
                ** (
                    (prior_ratings[bout["opponent"]] - prior_ratings[bout["fighter"]])
                    / 400
                )
            )
            ratings[bout["fighter"]] += 32 * (scores[bout["results"]] - expected_score)
            bout_counts[bout["fighter"]] += 1
        expected += [
            (fighter, year, n, ratings[fighter]) for fighter, n in bout_counts.items()
        ]
    assert_rows_equal(analytics.fighter_elo(spark, data_dir), expected)


def test_fighter_elo_does_not_broadcast_yearly_ratings(spark, settings, written_plans):
    settings("spark.sql.autoBroadcastJoinThreshold", "4k")
    outcome = {"name_1": "Ann", "name_2": "Bo", "win_loss_1": "W", "win_loss_2": "L"}
    rows = [
        make_fight(str(year), date=f"May 1, {year}", **outcome)
        for year in range(2000, 2004)
    ]
    ratings_df = fighter_elo(
        published_fights(create_input_df(spark, "raw_fights", rows))
    )
    rating_gain, expected = 0.0, []
    for year in range(2000, 2004):
        rating_gain += 32 / (1 + 10 ** (2 * rating_gain / 400))
        expected += [
            ("Ann", year, 1, 1500 + rating_gain),
            ("Bo", year, 1, 1500 - rating_gain),
        ]
    assert_rows_equal(ratings_df, expected)
    assert not any("Broadcast" in plan for plan in written_plans)

"""Connected components, PageRank and Elo ratings of fighters, from the published fights."""

from functools import reduce

from pyspark.sql import DataFrame

from ringside.analytics.bouts import HAS_TWO_FIGHTERS, IS_DECIDED, fighter_bouts
from ringside.operators.columns import aggregate_by
from ringside.operators.graphs import connected_components, page_rank
from ringside.operators.skew import find_hot_keys, salted_join
from ringside.workspace import can_broadcast, materialize


def fighter_components(fights: DataFrame) -> DataFrame:
    """Return each fighter's connected component in the opponent graph."""
    edges = fights.filter(HAS_TWO_FIGHTERS).selectExpr("name_1 AS src", "name_2 AS dst")
    return connected_components(edges).withColumnRenamed("node", "fighter")


def fighter_win_rank(fights: DataFrame) -> DataFrame:
    """Compute each fighter's PageRank in the graph of loser-to-winner edges."""
    edges = fights.filter(HAS_TWO_FIGHTERS).selectExpr(
        "IF(win_loss_1 = 'L', name_1, name_2) AS src",
        "IF(win_loss_1 = 'L', name_2, name_1) AS dst",
        f"{IS_DECIDED} AS decided",
    )
    edges = materialize(edges, "meetings")
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return page_rank(nodes, edges.filter("decided")).withColumnRenamed(
        "node", "fighter"
    )


def fighter_elo(
    fights: DataFrame, start: float = 1500, k_factor: float = 32
) -> DataFrame:
    """Compute each fighter's Elo rating at the end of every year in which they won, lost or drew.

    Each year is one rating period: all its bouts use the ratings from the start of the year. Years
    are processed sequentially, and each reads only its own partition.
    """
    is_rated = (
        f"date IS NOT NULL AND ({IS_DECIDED} OR win_loss_1 = 'D' AND win_loss_2 = 'D')"
    )
    bouts = fighter_bouts(fights.filter(is_rated)).selectExpr(
        "fighter",
        "opponent",
        "CASE result WHEN 'W' THEN 1D WHEN 'D' THEN 0.5D ELSE 0D END AS score",
        "year(date) AS fight_year",
    )
    bouts = materialize(bouts.hint("rebalance", "fight_year"), "bouts", "fight_year")
    # Every bout appears once per side, so the fighter and opponent columns have the same hot keys.
    hot_keys = find_hot_keys(bouts, "fighter")

    ratings = bouts.filter("false").selectExpr("fighter", "0L AS bouts", "0D AS gain")
    history = [
        ratings.selectExpr("fighter", "0 AS fight_year", "bouts", "gain AS rating")
    ]
    years = sorted(year for (year,) in bouts.select("fight_year").distinct().collect())
    for year in years:
        year_bouts = bouts.filter(f"fight_year = {year}")
        # Every broadcast passes through the driver, so the joins of all years share one threshold.
        is_broadcastable = can_broadcast(ratings, times=2 * len(years))
        for role in ("fighter", "opponent"):
            gains = ratings.selectExpr(f"fighter AS {role}", f"gain AS {role}_gain")
            year_bouts = salted_join(
                year_bouts,
                gains,
                role,
                "left",
                hot_keys,
                may_broadcast=is_broadcastable,
            )
        rating_diff = "coalesce(opponent_gain, 0) - coalesce(fighter_gain, 0)"
        delta_expr = (
            f"{k_factor} * (score - 1 / (1 + power(10, ({rating_diff}) / 400)))"
        )
        deltas = year_bouts.selectExpr(
            "fighter", "1L AS bouts", f"{delta_expr} AS gain"
        )
        prior_gains = ratings.selectExpr("fighter", "0L", "gain")
        totals = aggregate_by(
            deltas.union(prior_gains), ["fighter"], bouts="sum(bouts)", gain="sum(gain)"
        )
        ratings = materialize(totals, "ratings")
        history.append(
            ratings.filter("bouts > 0").selectExpr(
                "fighter", str(year), "bouts", f"{start} + gain"
            )
        )
    return reduce(DataFrame.union, history)

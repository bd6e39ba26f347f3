"""Reports on fights by year, referee, judge, location and method."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringside.analytics.bouts import FINISH_TYPE_EXPR, with_durations
from ringside.functions.text import strip
from ringside.operators.columns import derive, aggregate_by
from ringside.schemas import UNKNOWN

_METHOD = f"coalesce(method, '{UNKNOWN}')"


def method_trends(fights: DataFrame) -> DataFrame:
    """Return fight count, yearly share, mean duration and mean strikes per year and method."""
    dated_fights = with_durations(fights.filter("date IS NOT NULL"))
    method_stats = aggregate_by(
        derive(dated_fights, fight_year="year(date)", method=_METHOD),
        ["fight_year", "method"],
        n_fights="count(*)",
        mean_seconds="avg(fight_seconds)",
        mean_sig_strikes="avg(double(total_sig_strikes_1) + total_sig_strikes_2)",
    )
    # Safe to broadcast: there is at most one row per four-digit year.
    year_totals = aggregate_by(
        method_stats, ["fight_year"], year_fights="sum(n_fights)"
    ).hint("broadcast")
    return method_stats.join(year_totals, "fight_year").selectExpr(
        "fight_year",
        "method",
        "n_fights",
        "n_fights / year_fights AS year_share",
        "mean_seconds",
        "mean_sig_strikes",
    )


def referee_stats(fights: DataFrame) -> DataFrame:
    """Return each referee's fights, finishes (KOs and submissions) and exact median finish time.

    The median is computed from a per-second histogram to avoid skew from referees with many fights.
    """
    flagged = derive(
        with_durations(fights), finished=f"{FINISH_TYPE_EXPR} IN ('ko', 'submission')"
    )
    histogram = aggregate_by(
        derive(flagged, seconds="IF(finished, fight_seconds, NULL)"),
        ["referee", "seconds"],
        fights="count(*)",
        finishes="count_if(finished)",
        timed="count(seconds)",
    )
    cumulative_counts = derive(
        histogram,
        up_to="sum(timed) OVER (PARTITION BY referee ORDER BY seconds)",
        total="sum(timed) OVER (PARTITION BY referee)",
    )
    is_median_bin = "2 * (up_to - timed) <= total AND total <= 2 * up_to"
    return aggregate_by(
        cumulative_counts,
        ["referee"],
        n_fights="sum(fights)",
        n_finishes="sum(finishes)",
        finish_share="sum(finishes) / sum(fights)",
        median_finish_seconds=f"avg(IF({is_median_bin}, seconds, NULL))",
    )


def judge_dissent(scorecards: DataFrame) -> DataFrame:
    """Count each judge's parsed scorecards and how many disagree with the majority verdict."""
    verdict_expr = (
        "CASE WHEN score_1 > score_2 THEN 1 WHEN score_1 < score_2 THEN 2 ELSE 0 END"
    )
    verdicts = scorecards.filter("score_1 IS NOT NULL").selectExpr(
        "url_key", "judge", f"{verdict_expr} AS verdict"
    )
    # A fight's scorecards all come from one page, so the window partitions are small.
    window = "OVER (PARTITION BY url_key)"
    majority_cases = (
        f"WHEN avg(int(verdict = {n})) {window} > 0.5 THEN {n}" for n in range(3)
    )
    with_majority = derive(verdicts, majority=f"CASE {' '.join(majority_cases)} END")
    judge_stats = aggregate_by(
        with_majority.filter("judge != ''"),
        ["judge"],
        n_cards="count(*)",
        n_dissents="count_if(verdict != majority)",
    )
    return derive(judge_stats, dissent_share="n_dissents / n_cards")


def location_rollup(fights: DataFrame) -> DataFrame:
    """Count events, fights, fighters and knockdowns per location, per country and overall."""
    # Unpivot each fight into one row counting it under its event date, plus one row per fighter.
    facts = fights.selectExpr(
        f"coalesce(location, '{UNKNOWN}') AS location",
        """stack(3,
            date, NULL, 1, 0L,
            NULL, name_1, 0, kd_1,
            NULL, name_2, 0, kd_2) AS (date, fighter, fights, kd)""",
    )
    facts = aggregate_by(
        facts,
        ["location", "date", "fighter"],
        fights="sum(fights)",
        kd="sum(CAST(kd AS DEC(20)))",
    )
    country = strip("substring_index(location, ',', -1)")
    facts_by_level = facts.selectExpr(
        f"stack(3, 'location', location, 'country', {country}, 'all', 'All') AS (level, place)",
        "* EXCEPT (location)",
    )
    overall = fights.sparkSession.sql(
        "SELECT 'all' AS level, 'All' AS place, 0 AS fights, 0 AS kd"
    )
    return aggregate_by(
        facts_by_level.unionByName(overall, allowMissingColumns=True),
        ["level", "place"],
        n_events="count(date)",
        n_fights="sum(fights)",
        n_fighters="count(DISTINCT fighter)",
        knockdowns="try_cast(sum(kd) AS BIGINT)",
    )


def top_performances(bouts: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top bouts by significant strikes landed, breaking ties by link and side.

    Spark applies the rank limit in every task before the shuffle.
    """
    valid_bouts = bouts.filter("date IS NOT NULL AND sig_landed IS NOT NULL")
    window = "PARTITION BY year(date) ORDER BY sig_landed DESC, fight_link, side"
    return valid_bouts.selectExpr(
        "year(date) AS fight_year",
        f"row_number() OVER ({window}) AS rank",
        *("fight_link", "side", "fighter", "opponent", "sig_landed"),
    ).filter(f"rank <= {places}")


def approx_strike_quantiles(
    bouts: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of significant strikes landed per bout by method (0.1% rank error)."""
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    method_stats = aggregate_by(
        derive(bouts.filter("sig_landed IS NOT NULL"), method=_METHOD),
        ["method"],
        n_bouts="count(*)",
        quantiles=f"percentile_approx(sig_landed, array({fractions}), 1000)",
    )
    pairs = f"arrays_zip(array({', '.join(map(str, percentiles))}), quantiles)"
    return method_stats.selectExpr(
        "*", f"inline({pairs}) AS (percent, sig_landed)"
    ).select("method", "percent", "n_bouts", "sig_landed")

"""Career statistics per fighter, aggregated from ``fighter_bouts``. Sums are null on overflow."""

from pyspark.sql import DataFrame

from ringside.analytics.bouts import FINISH_TYPE_EXPR, FINISH_TYPES, HAS_TWO_FIGHTERS
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.sequences import collapse_runs
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

# Maps each column of a fighter's record to the result code it counts.
RECORD_RESULTS = {"wins": "W", "losses": "L", "draws": "D", "no_contests": "NC"}


def fighter_records(bouts: DataFrame) -> DataFrame:
    """Return each fighter's bout counts by result, wins by finish type, and first and last date."""
    return aggregate_by(
        bouts,
        ["fighter"],
        bouts="count(*)",
        **{
            name: f"count_if(result = '{result}')"
            for name, result in RECORD_RESULTS.items()
        },
        **{
            f"{finish_type}_wins": f"count_if(result = 'W' AND {FINISH_TYPE_EXPR} = '{finish_type}')"
            for finish_type in FINISH_TYPES
        },
        first_date="min(date)",
        last_date="max(date)",
    )


def fighter_striking(bouts: DataFrame) -> DataFrame:
    """Compute career rates as ratios of sums over bouts with known duration and strike counts."""
    has_stats = (
        "fight_seconds > 0 AND sig_landed IS NOT NULL AND sig_absorbed IS NOT NULL"
    )

    def divide_sums(numerator: str, denominator: str) -> str:
        return f"try_divide(sum(double({numerator})), sum(double({denominator})))"

    return aggregate_by(
        bouts.filter(has_stats),
        ["fighter"],
        bouts="count(*)",
        seconds="try_sum(fight_seconds)",
        knockdowns="try_sum(kd)",
        landed_per_minute=f"60 * {divide_sums('sig_landed', 'fight_seconds')}",
        absorbed_per_minute=f"60 * {divide_sums('sig_absorbed', 'fight_seconds')}",
        accuracy=divide_sums("sig_landed", "sig_attempted"),
        control_share=divide_sums("coalesce(ctrl_seconds, 0)", "fight_seconds"),
    )


def win_streaks(bouts: DataFrame) -> DataFrame:
    """Return each fighter's longest win streak (the earliest if tied) and current streak."""
    dated_bouts = bouts.filter("date IS NOT NULL").selectExpr(
        "fighter", "date", "fight_link", "result <=> 'W' AS won"
    )
    streak_expr = (
        "struct(length, -run AS earliness, first.date AS start, last.date AS finish)"
    )
    return aggregate_by(
        collapse_runs(dated_bouts, ["fighter"], ["date", "fight_link"], "won"),
        ["fighter"],
        best=f"max(IF(won, {streak_expr}, NULL))",
        current_streak="max_by(IF(won, length, 0), run)",
    ).selectExpr(
        "fighter",
        "coalesce(best.length, 0) AS longest_streak",
        "best.start AS streak_start",
        "best.finish AS streak_end",
        "current_streak",
    )


def with_prior_totals(bouts: DataFrame, **measures: str) -> DataFrame:
    """Add ``days_since_last`` and each SQL measure's sum over prior days to every dated bout.

    Bouts are pre-aggregated per fighter and day, so the number of dates bounds each window's size.
    """
    dated_bouts = materialize(bouts.filter("date IS NOT NULL"), "bouts")
    daily_totals = aggregate_by(
        dated_bouts,
        ["fighter", "date"],
        **{name: f"try_sum({sql})" for name, sql in measures.items()},
    )
    fighter_window = "PARTITION BY fighter ORDER BY date"
    prior_window = (
        f"({fighter_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    prior_totals = derive(
        daily_totals,
        **{
            name: f"IF(count({name}) OVER {prior_window} = 0, 0, try_sum({name}) OVER {prior_window})"
            for name in measures
        },
        days_since_last=f"datediff(date, lag(date) OVER ({fighter_window}))",
    )
    return salted_join(dated_bouts, prior_totals, ["fighter", "date"])


def prefight_form(bouts: DataFrame) -> DataFrame:
    """Return each fighter's record and striking totals as of the day before each bout."""
    key_columns = ("fight_link", "side", "fighter", "date")
    stat_columns = ("kd", "sig_landed", "sig_absorbed", "ctrl_seconds")
    measures = {
        "prior_bouts": "1",
        "prior_wins": "int(result = 'W')",
        "prior_losses": "int(result = 'L')",
        **{f"prior_{name}": name for name in stat_columns},
    }
    prior_totals = with_prior_totals(
        bouts.select(*key_columns, "result", *stat_columns), **measures
    )
    return prior_totals.select(*key_columns, *measures, "days_since_last")


def common_opponents(bouts: DataFrame) -> DataFrame:
    """Return both fighters' prior records against their common opponents for each dated fight.

    Only the fighter with fewer opponents (``quiet``) is expanded to one row per opponent, then
    joined to the other (``busy``). This avoids a quadratic self-join on high-degree fighters.
    """
    dated_bouts = bouts.filter("date IS NOT NULL")
    dated_bouts = dated_bouts.select(
        "fight_link", "side", "date", "fighter", "opponent", "result"
    )
    dated_bouts = materialize(dated_bouts, "bouts")
    count_exprs = {
        "bouts": "count(*)",
        "wins": "count_if(result = 'W')",
        "losses": "count_if(result = 'L')",
    }
    daily_counts = aggregate_by(
        dated_bouts, ["fighter", "opponent", "date"], **count_exprs
    )
    # One entry per date keeps the collected array bounded.
    history_expr = f"collect_list(struct(date AS day, {', '.join(count_exprs)}))"
    histories = materialize(
        aggregate_by(daily_counts, ["fighter", "opponent"], history=history_expr),
        "rivalries",
    )
    degrees = materialize(
        aggregate_by(histories, ["fighter"], degree="count(*)"), "degrees"
    )
    fights = aggregate_by(
        salted_join(dated_bouts, degrees, "fighter"),
        ["fight_link", "date"],
        quiet="min(struct(degree, fighter, side))",
        busy="max(struct(degree, fighter)).fighter",
    ).selectExpr(
        "fight_link",
        "date",
        "quiet.fighter AS quiet",
        "busy",
        "quiet.side AS quiet_side",
    )
    fights = materialize(fights, "fights")
    matchup_keys = ["quiet", "busy", "date"]

    low_degree, high_degree = (
        histories.toDF(role, "opponent", f"{role}_history")
        for role in ("quiet", "busy")
    )
    expanded = salted_join(low_degree, fights.select(matchup_keys).distinct(), "quiet")
    prior_count_exprs = {
        f"{role}_{name}": f"""aggregate(
            {role}_history, 0L, (total, past) -> total + IF(past.day < date, past.{name}, 0))"""
        for role in ("quiet", "busy")
        for name in count_exprs
    }
    common_counts = derive(
        expanded.join(high_degree, ["busy", "opponent"]), **prior_count_exprs
    )
    matchup_totals = aggregate_by(
        common_counts.filter("quiet_bouts > 0 AND busy_bouts > 0"),
        matchup_keys,
        n_common="count(*)",
        **{name: f"sum({name})" for name in prior_count_exprs},
    )
    return salted_join(fights, matchup_totals, matchup_keys, "left").selectExpr(
        "fight_link",
        "coalesce(n_common, 0) AS n_common",
        *(
            f"coalesce(IF(quiet_side = {side}, quiet_{name}, busy_{name}), 0) AS {name}_{side}"
            for side in (1, 2)
            for name in count_exprs
        ),
    )


def head_to_head(fights: DataFrame) -> DataFrame:
    """Return the head-to-head record of each pair of fighters with multiple published fights."""
    pairs = derive(
        fights.filter(HAS_TWO_FIGHTERS),
        fighter_a="least(name_1, name_2)",
        fighter_b="greatest(name_1, name_2)",
    )
    return aggregate_by(
        pairs,
        ["fighter_a", "fighter_b"],
        n_fights="count(*)",
        wins_a="count_if(IF(name_1 < name_2, win_loss_1, win_loss_2) = 'W')",
        wins_b="count_if(IF(name_1 < name_2, win_loss_2, win_loss_1) = 'W')",
        first_date="min(date)",
        last_date="max(date)",
    ).filter("n_fights > 1")

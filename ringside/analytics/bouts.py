"""Compute fight durations and unpivot fights into one row per fighter."""

from pyspark.sql import DataFrame

from ringside.functions.numbers import clock_seconds, split_landed
from ringside.functions.sql import regexp_group, matches
from ringside.operators.columns import derive

HAS_TWO_FIGHTERS = "name_1 != name_2"
IS_DECIDED = (
    "(win_loss_1 = 'W' AND win_loss_2 = 'L' OR win_loss_1 = 'L' AND win_loss_2 = 'W')"
)

# Finish type of each method; null for disqualifications, no contests and unknown methods.
FINISH_TYPES = ("ko", "submission", "decision")
FINISH_TYPE_EXPR = """CASE
    WHEN method = 'KO/TKO' THEN 'ko'
    WHEN method = 'Submission' THEN 'submission'
    WHEN startswith(method, 'Decision') THEN 'decision'
    END"""


def fighter_value(template: str) -> str:
    """Return SQL for the fighter's value of a per-side column template, such as ``kd_{}``."""
    return f"IF(side = 1, {template.format(1)}, {template.format(2)})"


def opponent_value(template: str) -> str:
    """Return SQL for the opponent's value of a per-side column template."""
    return f"IF(side = 1, {template.format(2)}, {template.format(1)})"


def with_durations(fights: DataFrame) -> DataFrame:
    """Add ``scheduled_seconds`` and ``fight_seconds``.

    A time format like ``3 Rnd (10-5-5)`` lists the minutes per round; no list means one unlimited
    round. The duration is null if the clock cannot be parsed or is inconsistent with the format.
    """

    def sum_as_seconds(minutes_expr: str) -> str:
        return f"try_multiply(aggregate({minutes_expr}, 0L, (total, m) -> try_add(total, m)), 60)"

    round_minutes = regexp_group("time_format", r"\((\d++(?:-\d++)*+)\)\z")
    is_valid_clock = matches("time", r"^\d++:[0-5]\d\z")
    parsed = derive(
        fights,
        _minutes=f"try_cast(split(nullif({round_minutes}, ''), '-') AS ARRAY<BIGINT>)",
        _clock=f"IF({is_valid_clock}, {clock_seconds('time')}, NULL)",
    )
    return derive(
        parsed,
        scheduled_seconds=sum_as_seconds("_minutes"),
        fight_seconds=f"""CASE
            WHEN _minutes IS NULL THEN IF(round = 1, _clock, NULL)
            WHEN round < 1 OR round > size(_minutes) THEN NULL
            WHEN _clock > try_multiply(element_at(_minutes, int(round)), 60) THEN NULL
            ELSE try_add({sum_as_seconds("slice(_minutes, 1, int(round) - 1)")}, _clock)
            END""",
    ).drop("_minutes", "_clock")


def fighter_bouts(fights: DataFrame, **extra: str) -> DataFrame:
    """Unpivot each published fight with two distinct names into one typed row per ``side``.

    ``extra`` maps additional column names to SQL expressions, which may reference the fight's
    columns and use ``fighter_value`` and ``opponent_value``.
    """
    strike_exprs = {}
    for kind in ("sig", "total"):
        for side in (1, 2):
            landed, attempted = split_landed(f"{kind}_str_{side}")
            strike_exprs |= {
                f"{kind}_landed_{side}": landed,
                f"{kind}_attempted_{side}": attempted,
            }
    fight_stats = derive(
        with_durations(fights.filter(HAS_TWO_FIGHTERS)), **strike_exprs
    )
    columns = {
        "fighter": fighter_value("name_{}"),
        "opponent": opponent_value("name_{}"),
        "result": fighter_value("win_loss_{}"),
        "method": "method",
        "kd": fighter_value("kd_{}"),
        "sig_landed": fighter_value("sig_landed_{}"),
        "sig_attempted": fighter_value("sig_attempted_{}"),
        "total_landed": fighter_value("total_landed_{}"),
        "total_attempted": fighter_value("total_attempted_{}"),
        "sig_absorbed": opponent_value("sig_landed_{}"),
        "sig_head": fighter_value("sig_head_{}"),
        "sig_body": fighter_value("sig_body_{}"),
        "sig_leg": fighter_value("sig_leg_{}"),
        "ctrl_seconds": fighter_value("ctrl_{}_seconds"),
        "fight_seconds": "fight_seconds",
        **extra,
    }
    return derive(fight_stats, side="explode(array(1, 2))").selectExpr(
        "fight_link",
        "side",
        "date",
        *(f"{sql} AS {name}" for name, sql in columns.items()),
    )

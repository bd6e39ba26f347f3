"""Data quality checks on the fight tables: validation, duplicates, conflicts and change history."""

from pyspark.sql import DataFrame

from ringside.analytics.bouts import with_durations
from ringside.functions.numbers import split_landed
from ringside.functions.sql import literals, names_where
from ringside.operators.columns import nullify_tokens, strip_strings, aggregate_by
from ringside.operators.sequences import with_previous
from ringside.operators.skew import salted_join
from ringside.schemas import RAW_FIGHT_COLUMNS, SIDES, UPDATE_ORDER, side_columns
from ringside.workspace import materialize


def _build_validation_rules() -> dict[str, list[str]]:
    """Map each rule to its violation conditions. Any true condition fails it; null ones do not."""
    outcomes = (("W", "L"), ("L", "W"), ("D", "D"), ("NC", "NC"))
    is_valid = " OR ".join(
        f"win_loss_1 <=> '{a}' AND win_loss_2 <=> '{b}'" for a, b in outcomes
    )
    strike_exprs = {
        name: split_landed(name) for name in side_columns("sig_str", "total_str")
    }
    return {
        "no_date": ["date IS NULL"],
        "bad_names": ["name_1 IS NULL", "name_2 IS NULL", "name_1 = name_2"],
        "bad_outcome": [f"NOT ({is_valid})"],
        "bad_clock": ["fight_seconds IS NULL"],
        "landed_over_attempted": [
            f"{landed} > {attempted}" for landed, attempted in strike_exprs.values()
        ],
        "targets_mismatch": [
            f"total_sig_strikes_{side} != {strike_exprs[f'sig_str_{side}'][0]}"
            for side in SIDES
        ],
        "control_out_of_range": [
            f"ctrl_{side}_seconds < 0 OR ctrl_{side}_seconds > fight_seconds"
            for side in SIDES
        ],
    }


def validate_fights(fights: DataFrame) -> DataFrame:
    """Return one row per published fight and violated ``rule``."""
    violations = names_where(
        (rule, " OR ".join(conditions))
        for rule, conditions in _build_validation_rules().items()
    )
    return with_durations(fights).selectExpr(
        "fight_link", f"explode({violations}) AS rule"
    )


def duplicate_bouts(fights: DataFrame) -> DataFrame:
    """Find published fights with the same date and fighter names under different links.

    ``bout_link`` is the canonical link to keep: the smallest in each duplicate group.
    """
    bout_keys = ["date", "fighter_a", "fighter_b"]
    keyed_fights = fights.dropna(subset=["date", "name_1", "name_2"]).selectExpr(
        "fight_link",
        "date",
        "least(name_1, name_2) AS fighter_a",
        "greatest(name_1, name_2) AS fighter_b",
    )
    keyed_fights = materialize(keyed_fights, "bouts")
    link_counts = aggregate_by(
        keyed_fights, bout_keys, bout_link="min(fight_link)", n_links="count(*)"
    )
    return salted_join(
        keyed_fights, link_counts.filter("n_links > 1"), bout_keys
    ).select("fight_link", "bout_link", "date", "n_links")


def fight_conflicts(conflicts: DataFrame) -> DataFrame:
    """Return the columns that differ between versions of each link in ``conflicting_fights``."""
    versions = conflicts.filter("fight_link IS NOT NULL")
    map_entries = ", ".join(
        f"'{c}', string({c})" for c in versions.columns if c != "fight_link"
    )
    unpivoted = versions.selectExpr(
        "fight_link", f"explode(map({map_entries})) AS (column_name, value)"
    )
    value_counts = aggregate_by(
        unpivoted, ["fight_link", "column_name", "value"], n="count(*)"
    )
    return aggregate_by(
        value_counts,
        ["fight_link", "column_name"],
        n_versions="sum(n)",
        n_values="count(*)",
    ).filter("n_values > 1")


def prepare_updates(updates: DataFrame) -> DataFrame:
    """Trim strings, nullify null tokens and drop scrapes without a link. Values are not cast."""
    return nullify_tokens(strip_strings(updates)).filter("fight_link IS NOT NULL")


def fight_history(updates: DataFrame) -> DataFrame:
    """Return one row per scrape and column that changed since the fight's previous scrape."""
    columns = [name for name in RAW_FIGHT_COLUMNS if name != "fight_link"]
    scrapes = prepare_updates(updates).selectExpr(
        "fight_link", *UPDATE_ORDER, f"array({', '.join(columns)}) AS scraped"
    )
    lagged = with_previous(scrapes.distinct(), ["fight_link"], UPDATE_ORDER, "scraped")
    zipped_values = f"arrays_zip(array({literals(columns)}), previous, scraped)"
    return (
        lagged.filter("previous != scraped")
        .selectExpr(
            "fight_link",
            "update_id",
            "scraped_at",
            f"inline({zipped_values}) AS (column_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
    )

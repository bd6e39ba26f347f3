"""Fight cleaning: convert 29 scraped string columns into 33 typed columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from ringside.functions.dates import LONG_DATE_FORMAT, parse_date
from ringside.functions.numbers import (
    clock_seconds,
    duration_seconds,
    landed_count,
    sum_columns,
    to_long,
)
from ringside.functions.sql import literal, quote
from ringside.functions.text import null_if_missing
from ringside.operators.columns import (
    apply_schema,
    columns_of_type,
    derive,
    normalize_column_names,
    nullify_tokens,
    require_columns,
    aggregate_by,
)
from ringside.operators.profiling import numeric_types
from ringside.operators.versions import conflicting_rows, drop_duplicate_rows
from ringside.schemas import (
    CLEAN_FIGHT_COLUMNS,
    SIDES,
    STRIKE_TARGETS,
    UNKNOWN,
    side_columns,
)
from ringside.workspace import materialize

# The derived columns cannot be computed without these.
REQUIRED_COLUMNS = ("date", "referee", *side_columns(*STRIKE_TARGETS, "ctrl"))

# SQL expressions that parse each count column, returning null for unparseable values.
_COUNT_EXPRS = {
    **{name: to_long(name) for name in ("round", *side_columns("kd"))},
    **{name: landed_count(name) for name in side_columns(*STRIKE_TARGETS)},
}

# The only date format that the source sites use.
SITE_DATE_FORMS = {"long": LONG_DATE_FORMAT}


def clean_fights(
    raw: DataFrame,
    allow_missing: bool = False,
    date_forms: Mapping[str, str] = SITE_DATE_FORMS,
) -> DataFrame:
    """Clean each row independently: fill nulls, parse the date and counts, and derive four columns.

    A missing referee becomes Unknown, an unparseable date null and an unparseable count 0. Input
    missing any of the ``REQUIRED_COLUMNS`` raises an error; with ``allow_missing``, the steps that
    need the column are skipped instead.
    """
    fights = nullify_tokens(normalize_column_names(raw))
    if not allow_missing:
        require_columns(fights, REQUIRED_COLUMNS)
    present = set(fights.columns)

    clean_exprs = {
        "date": parse_date("date", date_forms),
        "referee": f"coalesce(referee, '{UNKNOWN}')",
        **{name: f"coalesce({expr}, 0L)" for name, expr in _COUNT_EXPRS.items()},
    }
    derived_exprs = {}
    for side in SIDES:
        targets = [f"{target}_{side}" for target in STRIKE_TARGETS]
        if present.issuperset(targets):
            derived_exprs[f"total_sig_strikes_{side}"] = sum_columns(targets)
    for ctrl_column in side_columns("ctrl"):
        if ctrl_column in present:
            derived_exprs[f"{ctrl_column}_seconds"] = duration_seconds(ctrl_column)
    fights = derive(
        fights, **{name: expr for name, expr in clean_exprs.items() if name in present}
    )
    return derive(fights, **derived_exprs)


def wrangle_fights(
    raw: DataFrame, allow_missing: bool = False, extra_columns: bool = False
) -> DataFrame:
    """Clean the rows, then deduplicate those that are identical after cleaning.

    With ``extra_columns``, any additional input columns that hold only numbers are cast to numeric
    types and their nulls filled with 0. Otherwise all additional columns remain strings.
    """
    cleaned = clean_fights(raw, allow_missing)
    return drop_duplicate_rows(
        _cast_extra_columns(cleaned) if extra_columns else cleaned
    )


def _cast_extra_columns(cleaned: DataFrame) -> DataFrame:
    extra = cleaned.drop(*CLEAN_FIGHT_COLUMNS)
    base_columns = [name for name in cleaned.columns if name not in extra.columns]
    ordered = cleaned.selectExpr(*map(quote, base_columns + extra.columns))
    typed = apply_schema(ordered, numeric_types(extra))
    numeric = [
        name for name in columns_of_type(typed, NumericType) if name not in base_columns
    ]
    return derive(typed, **{name: f"coalesce({quote(name)}, 0)" for name in numeric})


def unpivot_extra_columns(cleaned: DataFrame) -> DataFrame:
    """Unpivot the extra columns to one row per cell, with its type and numeric or text value."""
    cell_type = "STRUCT<column_name STRING, data_type STRING, number_value DOUBLE, text_value STRING>"
    cells = []
    for column in cleaned.drop(*CLEAN_FIGHT_COLUMNS).schema:
        dtype = column.dataType.typeName()
        value = quote(column.name)
        values = f"NULL, {value}" if dtype == "string" else f"{value}, NULL"
        cells.append(
            f"CAST(struct({literal(column.name)}, '{dtype}', {values}) AS {cell_type})"
        )
    array_expr = f"CAST(array({', '.join(cells)}) AS ARRAY<{cell_type}>)"
    return cleaned.selectExpr("fight_link", f"inline({array_expr})")


def conflicting_fights(raw: DataFrame) -> DataFrame:
    """Return the distinct cleaned rows that have no link or share one with a different cleaned row.

    Identical raw rows clean identically, so only the few links with differing raw rows are cleaned.
    """
    candidates = conflicting_rows(
        derive(raw, fight_link=null_if_missing("fight_link")), "fight_link"
    )
    return conflicting_rows(
        materialize(clean_fights(candidates), "suspects"), "fight_link"
    )


def coercion_losses(raw: DataFrame) -> DataFrame:
    """Count each value that ``clean_fights`` cannot parse and coerces to null or 0."""
    duration_exprs = {name: clock_seconds(name) for name in side_columns("ctrl")}
    parse_exprs = {
        "date": parse_date("date", SITE_DATE_FORMS),
        **_COUNT_EXPRS,
        **duration_exprs,
    }
    unparsed = nullify_tokens(raw.select(*parse_exprs)).selectExpr(
        *(
            f"IF({expr} IS NULL, {name}, NULL) AS {name}"
            for name, expr in parse_exprs.items()
        )
    )
    cells = ", ".join(f"'{name}', {name}" for name in parse_exprs)
    values = unparsed.selectExpr(
        f"stack({len(parse_exprs)}, {cells}) AS (column_name, raw_value)"
    )
    return aggregate_by(
        values.filter("raw_value IS NOT NULL"),
        ["column_name", "raw_value"],
        n_rows="count(*)",
    )

"""Match fields to known columns by their values, regardless of name or position.

Each value yields two tokens: the value itself and its *format* (``17 of 40`` becomes ``99 a 99``).
A reference table provides token frequencies for each known column. Each field's tokens are counted
and joined to that profile, then fields are assigned one-to-one to columns within each table.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringside.functions.sql import literal, quote
from ringside.functions.text import null_if_missing, strip
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

# Format symbols for digits, uppercase letters, other letters, and long runs of lowercase words.
_FORMAT_REPLACEMENTS = {
    r"\p{Nd}": "9",
    r"\p{Lu}+": "A",
    r"[\p{L}\p{M}&&[^A]]+": "a",
    "(?: a){2,}+": " a a",
}

# Weight of a column's own token frequencies relative to the frequencies across all columns.
_SMOOTHING_FACTOR = 9


@dataclass(frozen=True)
class ColumnMatchConfig:
    """Thresholds for matching a field to a known column.

    At least ``min_containment`` of the field's values must have a format that is common in the
    column, meaning it covers at least ``usual_share`` of the column's values. The score must also
    reach ``min_score_ratio`` times the field's best score across all columns.
    """

    min_containment: float = 0.5
    usual_share: float = 0.005
    min_score_ratio: float = 0.5


def column_profile(reference: DataFrame) -> DataFrame:
    """Return the ``share`` and ``weight`` of each ``token`` in each reference ``column``.

    The weight is the token's log-likelihood ratio between this column and a column in which it was
    never observed.
    """
    cells = ", ".join(
        f"{literal(name)}, string({quote(name)})" for name in reference.columns
    )
    cells = reference.selectExpr(
        f"stack({len(reference.columns)}, {cells}) AS (column, value)"
    )
    shares = _token_shares(cells, ["column"]).drop("n_values")
    total_share = _fixed_point_sum("share", "OVER (PARTITION BY token)")
    weight = (
        f"ln(1 + {_SMOOTHING_FACTOR * len(reference.columns)} * share / {total_share})"
    )
    return materialize(derive(shares, weight=weight), "profile")


def find_candidate_columns(
    cells: DataFrame,
    profile: DataFrame,
    table_col: str,
    field_col: str,
    config: ColumnMatchConfig = ColumnMatchConfig(),
) -> DataFrame:
    """Return the candidate columns for each field of each table, given one row per ``value``.

    Each candidate has a ``containment``, a ``score`` (the values' mean weight) and a ``confidence``
    (the column's log-probability, normalised over all columns). Missing values are ignored, so a
    field with only missing values has no candidates.
    """
    tokens = materialize(_token_shares(cells, [table_col, field_col]), "tokens")
    reference_tokens = profile.selectExpr(
        "token", "column", "weight", f"share >= {config.usual_share} AS usual"
    )
    scored = aggregate_by(
        salted_join(tokens, reference_tokens, "token"),
        [table_col, field_col, "n_values", "column"],
        score=_fixed_point_sum("share * weight"),
        containment=_fixed_point_sum("IF(token.is_form AND usual, share, 0)"),
    )
    field_window = f"OVER (PARTITION BY {quote(table_col)}, {quote(field_col)})"
    scored = derive(
        derive(scored, best=f"max(score) {field_window}"),
        lag="n_values * (score - best)",
    )
    normalizer = _fixed_point_sum("exp(lag)", field_window)
    candidates = derive(scored, confidence=f"lag - ln({normalizer})").filter(
        f"containment >= {config.min_containment} AND score >= {config.min_score_ratio} * best"
    )
    return candidates.select(
        table_col, field_col, "column", "containment", "score", "confidence"
    )


def assign_columns(candidates: DataFrame, table_col: str, field_col: str) -> DataFrame:
    """Greedily match each table's fields one-to-one to columns, highest confidence first."""
    option_struct = f"struct(-confidence, -score, column, {quote(field_col)} AS field)"
    ranked = aggregate_by(
        candidates, [table_col], options=f"sort_array(collect_list({option_struct}))"
    )
    assignments_expr = """aggregate(options, slice(options, 1, 0), (taken, next) -> IF(
        exists(taken, t -> t.field = next.field OR t.column = next.column),
        taken, array_append(taken, next)))"""
    pairs = ranked.selectExpr(quote(table_col), f"explode({assignments_expr}) AS pair")
    return pairs.selectExpr(
        quote(table_col), f"pair.field AS {quote(field_col)}", "pair.column"
    )


def _fixed_point_sum(value: str, window: str = "") -> str:
    """Return SQL that sums small numbers in fixed point, so the result is order-independent."""
    return f"(sum(bigint(({value}) * 1e15)) {window} / 1e15)"


def _token_shares(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's ``n_values`` and the ``share`` of those values with each ``token``."""
    non_missing = cells.filter(f"{null_if_missing('value')} IS NOT NULL")
    format_expr = text_expr = strip("value")
    for pattern, symbol in _FORMAT_REPLACEMENTS.items():
        format_expr = f"regexp_replace({format_expr}, {literal(pattern)}, '{symbol}')"
    tokens_expr = f"""explode(array(struct(false AS is_form, xxhash64({text_expr}) AS hash),
        struct(true AS is_form, xxhash64({format_expr}) AS hash)))"""
    value_counts = aggregate_by(non_missing, [*keys, "value"], n="count(*)")
    token_counts = aggregate_by(
        derive(value_counts, token=tokens_expr), [*keys, "token"], n="sum(n)"
    )
    token_counts = materialize(token_counts, "counts")
    totals = materialize(
        aggregate_by(token_counts, keys, n_values="sum(n) DIV 2"), "totals"
    )
    return derive(salted_join(token_counts, totals, keys), share="n / n_values").drop(
        "n"
    )

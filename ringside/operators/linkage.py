"""Unsupervised record linkage using the Fellegi-Sunter model (1969).

Two records agree on a field with probability ``m`` if they describe the same entity, and ``u`` if
they do not. ``u`` is computed exactly from the value frequencies in both tables, and ``m`` is
fitted by expectation maximisation. Only records that share a blocking key are compared, using
hashes of their values, and fitting reads only the counts of each agreement pattern. Following
Winkler (1989), agreement on a very frequent value gets a lower weight.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from ringside.functions.sql import pushdown_barrier, quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

_WEIGHTS_SCHEMA = (
    "field string, m double, u double, agreement_bits double, disagreement_bits double"
)
_PROBABILITY = "1 / (1 + pow(2, -score))"
_FIRST_GUESS = 0.9
_TOLERANCE = 1e-3
_MAX_STEPS = 50

# A value is common if at least 1 in N known rows has it, so a column has at most N common values.
_COMMON_VALUE_DENOMINATOR = 1000


@dataclass(frozen=True)
class LinkageConfig:
    """Comparison fields and blocking rules for record linkage.

    ``fields`` names groups of columns that share one weight, such as the names of two sides. A pair
    is compared if it agrees on all columns of any rule in ``blocks``. A block with more than
    ``block_size`` known records is not selective enough, so columns are added to its blocking key
    one at a time, in field order, until it fits. A pair that differs in one of those columns can
    then only be found through another block.
    """

    fields: Mapping[str, Sequence[str]]
    blocks: Sequence[Sequence[str]]
    block_size: int = 100
    min_probability: float = 0.5

    @property
    def columns(self) -> list[str]:
        return [column for columns in self.fields.values() for column in columns]

    @property
    def field_numbers(self) -> list[int]:
        return [n for n, columns in enumerate(self.fields.values()) for _ in columns]


class LinkageResult(NamedTuple):
    """The ``weights`` of each field, and each ``id``'s most probable ``match``, if it has one.

    A match has a ``score`` (its base-2 log odds) and the corresponding ``probability``.
    """

    weights: DataFrame
    matches: DataFrame


class _LinkageModel(NamedTuple):
    m: np.ndarray
    u: np.ndarray
    prior_odds: float

    def bits(self) -> tuple[np.ndarray, np.ndarray]:
        return np.log2(self.m / self.u), np.log2((1 - self.m) / (1 - self.u))

    def score(self, rule: LinkageConfig) -> str:
        """Return a SQL expression that scores ``agrees``. Missing values contribute zero."""
        agreement_bits, disagreement_bits = (
            bits[rule.field_numbers] for bits in self.bits()
        )
        weights = ", ".join(
            map(_double_array_literal, zip(disagreement_bits, agreement_bits))
        )
        terms = f"zip_with(agrees, array({weights}), (a, bits) -> coalesce(bits[int(a)], 0D))"
        return f"aggregate({terms}, {np.log2(self.prior_odds):.17e}D, (total, x) -> total + x)"

    def best_pattern(self, rule: LinkageConfig) -> str:
        """Return a SQL aggregate that selects the highest-scoring ``agrees`` pattern."""
        return f"max(struct({self.score(rule)}, agrees)).agrees"


def link_records(
    records: DataFrame, known: DataFrame, rule: LinkageConfig
) -> LinkageResult:
    """Link each of the ``records`` to its most probable match in ``known``.

    Both tables need the configured columns and an ``id``, which is never used for scoring. A record
    may have several rows, one per interpretation, and the best-scoring one is used. Rows are
    deduplicated, and ties between known rows go to the smallest id.
    """
    left = materialize(_hash_columns(records, rule).distinct(), "records")
    right = materialize(
        aggregate_by(_hash_columns(known, rule), ["hashes"], id="min(id)"), "known"
    )
    u, common_values = _chance_agreement(left, right, rule)

    pairs = _blocked_pairs(left, right, rule)
    model = _LinkageModel(np.maximum(_FIRST_GUESS, u), u, 1 / max(right.count(), 1))
    pairs = materialize(
        aggregate_by(pairs, ["id", "match"], agrees=model.best_pattern(rule)), "pairs"
    )
    model = _fit(pairs, model, left.select("id").distinct().count(), rule)

    common_agreements = "filter(common, c -> agrees[c.place])"
    frequency_penalty = f"coalesce(aggregate({common_agreements}, 0D, (total, c) -> total + c.bits), 0D)"
    scored = salted_join(pairs, common_values, "match", "left", may_broadcast=False)
    scored = derive(scored, score=f"{model.score(rule)} - {frequency_penalty}")
    best_matches = aggregate_by(
        scored, ["id"], best="min(struct(-score, match, score))"
    )
    matches = derive(
        best_matches.select("id", "best.match", "best.score"), probability=_PROBABILITY
    )
    weights = zip(
        rule.fields, *(column.tolist() for column in (model.m, model.u, *model.bits()))
    )
    return LinkageResult(
        records.sparkSession.createDataFrame(list(weights), _WEIGHTS_SCHEMA),
        matches.filter(f"probability >= {rule.min_probability!r}"),
    )


def _hash_columns(df: DataFrame, rule: LinkageConfig) -> DataFrame:
    hashes = ", ".join(
        f"nvl2({c}, xxhash64({c}), NULL)" for c in map(quote, rule.columns)
    )
    return df.selectExpr("id", f"array({hashes}) AS hashes")


def _chance_agreement(
    left: DataFrame, right: DataFrame, rule: LinkageConfig
) -> tuple[np.ndarray, DataFrame]:
    """Compute each field's ``u`` probability: the fraction of all value pairs that are equal.

    Also return each known row's ``common`` values, with the ``bits`` by which their relative
    frequency exceeds ``u``.
    """
    combined = left.selectExpr("true AS is_left", "hashes").union(
        right.selectExpr("false", "hashes")
    )
    exploded = combined.selectExpr(
        "is_left", "posexplode(hashes) AS (place, value)"
    ).dropna()
    value_counts = aggregate_by(
        exploded,
        ["place", "value"],
        a="double(count_if(is_left))",
        b="double(count_if(NOT is_left))",
    )
    value_counts = materialize(value_counts, "values")
    totals = {"hits": "sum(a * b)", "tries": "sum(a) * sum(b)", "n_known": "sum(b)"}
    column_stats = sorted(aggregate_by(value_counts, ["place"], **totals).collect())
    u = _smoothed_rates(column_stats, rule)
    n_known = np.ones(len(rule.columns))
    n_known[[row.place for row in column_stats]] += [
        row.n_known for row in column_stats
    ]

    frequency = f"b / {_double_array_literal(n_known)}[place]"
    bits = f"log2({frequency} / {_double_array_literal(u[rule.field_numbers])}[place])"
    common_values = derive(value_counts, bits=bits).filter(
        f"bits > 0 AND {frequency} * {_COMMON_VALUE_DENOMINATOR} >= 1"
    )
    exploded = right.selectExpr("id AS match", "posexplode(hashes) AS (place, value)")
    exploded = exploded.join(common_values.hint("broadcast"), ["place", "value"])
    return u, aggregate_by(
        exploded, ["match"], common="sort_array(collect_list(struct(place, bits)))"
    )


def _double_array_literal(numbers: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def _smoothed_rates(column_stats: list[Row], rule: LinkageConfig) -> np.ndarray:
    """Return ``hits / tries`` per field, with Laplace smoothing to avoid rates of 0 and 1."""
    agreements = np.ones(len(rule.fields))
    comparisons = np.full(len(rule.fields), 2.0)
    for row in column_stats:
        agreements[rule.field_numbers[row.place]] += row.hits
        comparisons[rule.field_numbers[row.place]] += row.tries
    return agreements / comparisons


def _blocked_pairs(left: DataFrame, right: DataFrame, rule: LinkageConfig) -> DataFrame:
    """Generate candidate ``(id, match)`` pairs by blocking, with per-column ``agrees`` flags."""

    def blocking_key(*parts: str) -> str:
        all_not_null = " AND ".join(f"{part} IS NOT NULL" for part in parts)
        return f"IF({all_not_null}, xxhash64({', '.join(parts)}), NULL)"

    hash_exprs = {
        column: f"hashes[{index}]" for index, column in enumerate(rule.columns)
    }
    keys = (
        blocking_key(str(n), *map(hash_exprs.get, columns))
        for n, columns in enumerate(rule.blocks)
    )
    keys = f"explode(array_compact(array({', '.join(keys)})))"
    left_blocked, right_blocked = derive(left, block=keys), derive(right, block=keys)

    pair_dfs = []
    remaining_hashes = iter(hash_exprs.values())
    while True:
        sizes = aggregate_by(right_blocked, ["block"], n="count(*)").filter(
            f"n > {rule.block_size}"
        )
        oversized = materialize(sizes.select("block"), "crowded")
        members = right_blocked.selectExpr("block", "id AS match")
        members = salted_join(members, oversized, "block", "left_anti")
        pair_dfs.append(
            salted_join(left_blocked, members, "block", may_broadcast=False)
        )
        if oversized.isEmpty():
            break
        # Known rows are distinct, so no block is oversized once its key includes every column.
        refined_key = f"xxhash64(block, {next(remaining_hashes)})"
        left_blocked, right_blocked = (
            materialize(
                derive(salted_join(df, oversized, "block"), block=refined_key),
                "narrowed",
            )
            for df in (left_blocked, right_blocked)
        )

    pairs = reduce(
        DataFrame.union, (df.select("id", "hashes", "match") for df in pair_dfs)
    )
    right_hashes = right.selectExpr("id AS match", "hashes AS others")
    pairs = salted_join(
        materialize(pairs.distinct(), "candidates"), right_hashes, "match"
    )
    return pairs.selectExpr(
        "id", "match", "zip_with(hashes, others, (a, b) -> a = b) AS agrees"
    )


def _fit(
    pairs: DataFrame, start: _LinkageModel, n_records: int, rule: LinkageConfig
) -> _LinkageModel:
    """Run expectation maximisation from an initial model that assumes every record has a match.

    A record has at most one match, so only its highest-scoring pair can count as one.
    """
    best_patterns = aggregate_by(pairs, ["id"], agrees=start.best_pattern(rule))
    pattern_counts = materialize(
        aggregate_by(best_patterns, ["agrees"], n="count(*)"), "patterns"
    )
    model = start
    for _ in range(_MAX_STEPS):
        # Decimal sums are order-independent. The element appended to each pattern counts matches.
        expected = f"CAST(n * {_PROBABILITY} AS DECIMAL(24, 9)) AS expected"
        exploded = derive(
            pattern_counts, score=pushdown_barrier(model.score(rule))
        ).selectExpr(
            expected, "posexplode(array_append(agrees, true)) AS (place, agrees)"
        )
        sums = {
            "hits": "double(sum(IF(agrees, expected, 0)))",
            "tries": "double(sum(expected))",
        }
        column_stats = sorted(
            aggregate_by(exploded.dropna(), ["place"], **sums).collect()
        )
        if not column_stats:
            break
        match_rate = (column_stats.pop().hits + 1) / (n_records + 1)
        m = np.maximum(_smoothed_rates(column_stats, rule), start.u)
        model, delta = (
            _LinkageModel(m, start.u, start.prior_odds * match_rate),
            abs(m - model.m).max(),
        )
        if delta < _TOLERANCE:
            break
    return model

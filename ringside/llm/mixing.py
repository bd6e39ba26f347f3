"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each source's documents are consumed in a seeded random order until its word budget is reached,
wrapping around for another epoch if needed. A running total of document sizes determines how many
words to take from each document, so no iteration is required.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ringside.functions.sql import literal, quote
from ringside.llm.prefix_sums import shuffled_prefix_sums
from ringside.llm.rows import apply_decisions, number_duplicates, row_key
from ringside.llm.texts import SPACE, WORD
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


@dataclass(frozen=True)
class Mixture:
    """Settings that determine how many words to sample from each source.

    ``weights`` maps sources to weights; omitted sources get 0. If it is a sequence, the weights are
    assigned cyclically to the sources in code point order, nulls last. The output has ``share``
    times the corpus word count. Each source is capped at ``max_epochs`` times its own word count,
    and any shortfall is redistributed among the others by weight. The output is smaller than
    requested only if all sources are exhausted.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not any(weights) or min(*weights, self.share, self.max_epochs - 1) < 0:
            raise ValueError(
                "A mix needs a positive weight, an epoch and nothing negative"
            )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the id, ``size``, ``source_size``, ``target`` and words ``taken`` for each input row.

    For each source, ``taken`` (counted across all epochs) sums to its target, rounded half up to an
    integer. Null is treated as a separate source. Null or blank texts have size 0 and contribute no
    words. Duplicate rows and rows with null ids are each counted and get their own position in the
    random order. Ties in that order are broken by id, nulls last.
    """
    return _build_plan(docs, mixture, seed, id_col, text_col, source_col).selectExpr(
        f"key.id AS {quote(id_col)}", "size", "source_size", "target", "taken"
    )


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build the mix from ``plan_mix``, with one copy of a row for each ``epoch`` that uses it.

    ``n_words`` is the copy's word count. At most one copy per source is flagged ``is_cut``, meaning
    its text is truncated after the last word within the budget.
    """
    selected_df = _build_plan(docs, mixture, seed, id_col, text_col, source_col).filter(
        "taken > 0"
    )
    epochs_df = derive(
        selected_df, epoch="explode(sequence(0, int((taken - 1) DIV size)))"
    )
    copies_df = derive(epochs_df, n_words="least(size, taken - epoch * size)")
    copies_df = copies_df.selectExpr(
        "key", "epoch", "n_words", "n_words < size AS is_cut"
    )

    text = quote(text_col)
    word_pattern = literal(rf"\G{SPACE}*+{WORD}")
    truncated_text = f"array_join(slice(regexp_extract_all({text}, {word_pattern}, 0), 1, int(n_words)), '')"
    mixed_df = apply_decisions(docs, copies_df, id_col)
    return mixed_df.withColumn(text_col, expr(f"IF(is_cut, {truncated_text}, {text})"))


def _build_plan(
    docs: DataFrame,
    mixture: Mixture,
    seed: int,
    id_col: str,
    text_col: str,
    source_col: str,
) -> DataFrame:
    sizes_df = docs.select(
        row_key(docs, id_col),
        expr(f"struct(string({quote(source_col)}) AS name) AS source"),
        expr(
            f"bigint(regexp_count(coalesce({quote(text_col)}, ''), {literal(WORD)})) AS size"
        ),
    )
    sizes_df = number_duplicates(sizes_df)
    sources_df = aggregate_by(sizes_df, ["source"], source_size="sum(size)")
    budgets_df = salted_join(
        sizes_df,
        materialize(_allocate_targets(sources_df, mixture), "targets"),
        "source",
    )
    offsets_df = shuffled_prefix_sums(budgets_df, "source", seed, words="size")

    full_epoch_words = "size * (budget DIV source_size)"
    partial_epoch_words = (
        "greatest(0, least(size, budget % source_size - words_before))"
    )
    return derive(
        offsets_df, taken=f"IF(size = 0, 0, {full_epoch_words} + {partial_epoch_words})"
    )


def _allocate_targets(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate word budgets. The unpartitioned windows process only one small row per source.

    Sources are exhausted in ascending order of capacity / weight. For each k, assume that exactly
    the first k are exhausted and compute the words per unit weight for the rest. The maximum of
    these rates gives the correct allocation.
    """
    weighted_df = derive(sources_df, weight=_source_weight_expr(mixture.weights))
    capacity_df = derive(
        weighted_df, capacity=f"IF(weight > 0, {mixture.max_epochs} * source_size, 0)"
    )
    running_window = (
        "OVER (ORDER BY try_divide(capacity, weight), source ROWS UNBOUNDED PRECEDING)"
    )
    total_budget = f"{float(mixture.share)!r}D * sum(source_size) OVER ()"
    remaining_df = derive(
        capacity_df,
        words_left=f"{total_budget} - (sum(capacity) {running_window} - capacity)",
        weight_left=f"sum(weight) OVER () - (sum(weight) {running_window} - weight)",
    )
    rate = "max(try_divide(words_left, weight_left)) OVER ()"
    return derive(
        remaining_df, target=f"least(double(capacity), weight * {rate})"
    ).selectExpr("source", "source_size", "target", "bigint(round(target)) AS budget")


def _source_weight_expr(weights: Mapping[str | None, float] | Sequence[float]) -> str:
    if isinstance(weights, Mapping):
        cases = (
            f"WHEN source.name <=> {'NULL' if name is None else literal(name)} THEN {float(w)!r}D"
            for name, w in weights.items()
        )
        return f"CASE {' '.join(cases)} ELSE 0D END"
    index = "row_number() OVER (ORDER BY source.name NULLS LAST) - 1"
    return f"array({', '.join(f'{float(w)!r}D' for w in weights)})[({index}) % {len(weights)}]"

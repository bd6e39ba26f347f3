"""Wrapper induction: learn fallback selectors that recover values after a page layout changes.

Wherever a selector still matches its text node, that node votes for the landmarks that locate it,
such as the preceding label or the heading above it. Landmarks with enough support are evaluated on
held-out pages, and the reliable ones recover the values that the selector no longer matches.

Pages are scanned twice, to select and to evaluate candidates. Their HTML is never shuffled. The
learned selectors can be persisted and applied to later pages, even if none has the old layout.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringside.functions.outline import Landmark, Outliner
from ringside.functions.sql import literals, quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import PageFilter, TextField, flat_map_pages
from ringside.workspace import materialize


@dataclass(frozen=True)
class InductionConfig:
    """The holdout split and the thresholds for accepting a landmark.

    A landmark needs support from ``min_share`` of the training pages that have the field. A text
    node has at most three landmarks, so at most ``3 / min_share`` are evaluated per field. At least
    ``min_precision`` of a landmark's matches on held-out pages must agree with the original selector.
    """

    held_out_percent: int = 25
    min_share: float = 0.1
    min_precision: float = 0.95


class RepairResult(NamedTuple):
    """The learned ``selectors`` and the ``values`` they recover.

    Each selector has a ``field``, its ``support`` (vote count) and two metrics from the held-out
    pages with that field: ``score`` (the fraction where it found the correct text) and
    ``precision``. It also has an ``accepted`` flag, and the ``wording`` and ``labels`` that
    ``extract_with_repairs`` reads.

    There is one value per page and missing field. It comes from the highest-scoring accepted
    selector that matches, with ties going to the one with more labels. If none matches, the value
    and its ``selector`` are null.
    """

    selectors: DataFrame
    values: DataFrame


def repair_selectors(
    pages: DataFrame,
    fields: Mapping[str, TextField],
    key: str,
    config: InductionConfig = InductionConfig(),
    choose: PageFilter | None = None,
) -> RepairResult:
    """Learn fallback selectors for ``fields`` from a table of ``html`` with a ``key`` per page."""
    outliner = Outliner([(field.selector, field.index) for field in fields.values()])
    is_held_out = f"pmod(xxhash64({quote(key)}), 100) < {config.held_out_percent}"
    candidates = _select_candidates(
        pages.filter(f"NOT {is_held_out}"), outliner, config.min_share, choose
    )
    evaluations = _evaluate_candidates(pages, outliner, candidates, choose).select(
        quote(key), "pos", "agrees", "texts"
    )
    evaluations = materialize(evaluations, "trials")

    selectors = _score_candidates(
        candidates, evaluations.filter(f"{is_held_out} AND agrees IS NOT NULL"), config
    )
    selectors = materialize(selectors, "selectors")
    ranked = aggregate_by(
        selectors.filter("accepted"),
        ["pos"],
        ranked="sort_array(collect_list(struct(-score, -n_labels, -support, selector, number)))",
    )
    field_expr = f"array({literals(fields)})[pos] AS field"
    missing = evaluations.filter("agrees IS NULL").join(
        ranked.hint("broadcast"), "pos", "left"
    )
    values = derive(
        missing, best="get(filter(ranked, s -> texts[s.number] IS NOT NULL), 0)"
    )
    return RepairResult(
        selectors.selectExpr(field_expr, "* EXCEPT (pos, number, n_labels)"),
        values.selectExpr(
            quote(key), field_expr, "texts[best.number] AS value", "best.selector"
        ),
    )


def extract_with_repairs(
    pages: DataFrame, fields: Mapping[str, TextField], selectors: DataFrame
) -> DataFrame:
    """Extract ``fields``, falling back to previously learned ``selectors`` for missing values.

    Accepted selectors are tried in the order described in ``RepairResult``, and the ``repaired``
    array lists the fields they filled. Rows with null HTML are dropped. Each page is parsed once
    and there is no shuffle, so ``pages`` may be a streaming DataFrame. The selectors, a few per
    field, are shipped in the task closure.
    """
    outliner = Outliner([(field.selector, field.index) for field in fields.values()])
    fallbacks: dict[str, list[Landmark]] = {name: [] for name in fields}
    accepted = selectors.filter(f"accepted AND field IN ({literals(fields)})").collect()
    for row in sorted(
        accepted, key=lambda s: (-s.score, -len(s.labels), -s.support, s.selector)
    ):
        fallbacks[row.field].append(Landmark(row.wording, row.labels))

    def extract_values(html: str) -> Iterator[tuple]:
        page, texts, repaired = outliner(html), [], []
        for (name, landmarks), selector_pos in zip(
            fallbacks.items(), page.outline.picked
        ):
            positions = chain([selector_pos], map(page.find, landmarks))
            pos = next((pos for pos in positions if pos is not None), None)
            texts.append(page.text(pos))
            if pos != selector_pos:
                repaired.append(name)
        yield *texts, repaired

    field_schema = ", ".join(f"{quote(name)} string" for name in fields)
    return flat_map_pages(
        pages, extract_values, f"{field_schema}, repaired array<string>"
    ).drop("pos")


def _select_candidates(
    pages: DataFrame, outliner: Outliner, min_share: float, choose: PageFilter | None
) -> DataFrame:
    """Return the landmarks with enough ``support``, indexed by ``number`` per field ``pos``."""

    def extract_landmarks(html: str) -> Iterator[tuple]:
        page = outliner(html)
        return (
            (None if pos is None else page.landmarks(pos),)
            for pos in page.outline.picked
        )

    schema = "landmarks array<struct<wording: string, labels: array<string>>>"
    page_landmarks = flat_map_pages(pages, extract_landmarks, schema, choose)
    # Append a null sentinel landmark, whose support is the number of pages that have the field.
    votes = page_landmarks.selectExpr(
        "pos", "explode(array_append(landmarks, NULL)) AS landmark"
    )
    vote_counts = materialize(
        aggregate_by(votes, ["pos", "landmark"], support="count(*)"), "votes"
    )
    totals = vote_counts.filter("landmark IS NULL").selectExpr(
        "pos", "support AS n_pages"
    )
    candidates = vote_counts.filter("landmark IS NOT NULL").join(
        totals.hint("broadcast"), "pos"
    )
    candidates = candidates.filter(f"support >= {min_share!r} * n_pages")
    number_expr = "row_number() OVER (PARTITION BY pos ORDER BY landmark) - 1 AS number"
    return materialize(
        candidates.selectExpr("pos", number_expr, "landmark.*", "support"), "landmarks"
    )


def _evaluate_candidates(
    pages: DataFrame,
    outliner: Outliner,
    candidates: DataFrame,
    choose: PageFilter | None,
) -> DataFrame:
    """Apply the candidate landmarks to each page and field.

    If the original selector matches, ``agrees`` says whether each landmark found the same node.
    Otherwise ``texts`` holds the text that each landmark found.
    """
    landmarks_by_field: dict[int, list[Landmark]] = {}
    for row in sorted(candidates.collect()):
        landmarks_by_field.setdefault(row.pos, []).append(
            Landmark(row.wording, row.labels)
        )

    def evaluate_page(html: str) -> Iterator[tuple]:
        page = outliner(html)
        for field_index, selector_pos in enumerate(page.outline.picked):
            positions = map(page.find, landmarks_by_field.get(field_index, ()))
            if selector_pos is None:
                yield None, list(map(page.text, positions))
            else:
                yield [
                    None if pos is None else pos == selector_pos for pos in positions
                ], None

    return flat_map_pages(
        pages, evaluate_page, "agrees array<boolean>, texts array<string>", choose
    )


def _score_candidates(
    candidates: DataFrame, held_out: DataFrame, config: InductionConfig
) -> DataFrame:
    scores = aggregate_by(
        held_out.selectExpr("pos", "posexplode(agrees) AS (number, agrees)"),
        ["pos", "number"],
        n_held_out="count(*)",
        score="count_if(agrees) / count(*)",
        precision="try_divide(count_if(agrees), count(agrees))",
    )
    selector_parts = """zip_with(split(wording, '[{][}]', size(labels) + 1), labels,
        (words, label) -> concat_ws('', words, '"' || label || '"'))"""
    return candidates.join(scores, ["pos", "number"], "left").selectExpr(
        *(
            "pos",
            "number",
            "size(labels) AS n_labels",
            f"array_join({selector_parts}, '') AS selector",
        ),
        *("support", "coalesce(n_held_out, 0) AS n_held_out", "score", "precision"),
        f"coalesce(precision >= {config.min_precision!r}, false) AS accepted",
        *("wording", "labels"),
    )

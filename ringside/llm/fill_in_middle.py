"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

Each text is split at two random boundaries and its middle is moved to the end, so that a
left-to-right model learns to infill. A task collects each text's boundaries in a ``BoundarySet``
and selects the two split points by rank. Python returns only offsets, not text; Spark generates the
random numbers and concatenates the segments. No shuffle is required.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr, left, lit, struct, substr, when

from ringside.functions.sql import literal, quote
from ringside.llm.boundary_set import CHUNK_SIZE, BoundarySet
from ringside.llm.rows import with_struct_fields, seeded_draws
from ringside.llm.texts import code_points, map_arrays, whole_text


def _is_space(chars: np.ndarray) -> np.ndarray:
    return (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))


# Maps each unit to a predicate for a boundary between two adjacent code points. A word includes its
# leading whitespace, and trailing whitespace at the end of a text is a separate unit.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "character": lambda before, after: np.ones(len(before), bool),
    "word": lambda before, after: _is_space(after) & ~_is_space(before),
    "line": lambda before, after: before == ord("\n"),
}


@dataclass(frozen=True)
class InfillConfig:
    """FIM settings: transform ``percent`` of the texts, split at ``unit`` boundaries (see ``UNITS``).

    Of those, ``suffix_first_percent`` use the ``spm`` form (suffix, prefix, middle) and the rest use
    ``psm``. Each segment is preceded by its marker. Markers must not overlap each other or
    themselves, so the end of a segment and the next marker can never form a spurious marker.
    """

    unit: str = "word"
    percent: int = 50
    suffix_first_percent: int = 50
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"The unit must be one of {', '.join(UNITS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("Percentages lie between 0 and 100")
        has_nested = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested or any(
            b.startswith(a[n:]) for a, b in pairs for n in range(1, len(a))
        ):
            raise ValueError(f"The markers overlap: {self.markers}")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def fill_in_middle(
    docs: DataFrame,
    config: InfillConfig = InfillConfig(),
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``infill_text`` columns.

    Both split points are sampled uniformly from the boundaries, including both ends of the text. If
    they are equal, the middle is empty. Texts that are not sampled, are null or empty, or contain a
    marker are left unchanged, with form ``plain`` and null lengths. Lengths are in code points.

    Sampling depends only on the seed and the id, so duplicate rows get identical results, as do
    equal texts with null ids. Very long texts are not truncated, and their boundaries take about
    one bit of memory per character.
    """
    text = whole_text(text_col)
    first_draw, second_draw, sample_draw, form_draw, *_ = seeded_draws(seed, id_col)

    def select_splits(texts: pa.Array, *draws: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), *(draw.to_pylist() for draw in draws))
        splits = [
            _select_split_points(find_boundaries(text, config.unit), *row_draws)
            for text, *row_draws in rows
        ]
        return pa.array(splits, pa.list_(pa.int32()))

    splits = map_arrays(select_splits, "array<int>", text, first_draw, second_draw)
    n_units = splits[0]
    start = splits[1]
    end = splits[2]

    is_plain = (sample_draw % 100 >= config.percent) | (text == "")
    for marker in config.markers:
        is_plain |= text.contains(marker)
    is_suffix_first = form_draw % 100 < config.suffix_first_percent
    prefix = concat(lit(config.prefix_marker), left(text, start))
    middle = concat(lit(config.middle_marker), substr(text, start + 1, end - start))
    suffix = concat(lit(config.suffix_marker), substr(text, end + 1))

    def select_by_form(
        plain: Column | str, spm: Column | str, psm: Column | str
    ) -> Column:
        return when(is_plain, plain).when(is_suffix_first, spm).otherwise(psm)

    infill_text = select_by_form(
        text, concat(suffix, prefix, middle), concat(prefix, suffix, middle)
    )
    output_fields = struct(
        n_units.cast("bigint").alias("n_units"),
        select_by_form("plain", "spm", "psm").alias("form"),
        when(~is_plain, start).cast("bigint").alias("prefix_chars"),
        when(~is_plain, end - start).cast("bigint").alias("middle_chars"),
        infill_text.alias("infill_text"),
    )
    return with_struct_fields(docs, output_fields)


def restore_texts(
    docs: DataFrame,
    config: InfillConfig = InfillConfig(),
    form_col: str = "form",
    text_col: str = "infill_text",
) -> DataFrame:
    """Add ``restored_text`` by inverting ``fill_in_middle``, using only the markers and the form.

    Texts whose form is null or neither ``psm`` nor ``spm`` are unchanged. Null texts become empty.
    """
    text = f"coalesce({quote(text_col)}, '')"
    prefix, suffix, middle = map(literal, config.markers)

    def extract(start_marker: str, end_marker: str | None = None) -> str:
        remainder = f"substring_index({text}, {start_marker}, -1)"
        return (
            f"substring_index({remainder}, {end_marker}, 1)"
            if end_marker
            else remainder
        )

    restored = f"""CASE {quote(form_col)}
        WHEN 'psm' THEN concat({extract(prefix, suffix)}, {extract(middle)}, {extract(suffix, middle)})
        WHEN 'spm' THEN concat({extract(prefix, middle)}, {extract(middle)}, {extract(suffix, prefix)})
        ELSE {text} END"""
    return with_struct_fields(docs, expr(f"struct({restored} AS restored_text)"))


def find_boundaries(text: str, unit: str) -> BoundarySet:
    """Return the valid split offsets for the text: 0 and the end of each unit."""
    return BoundarySet(_boundary_flags(text, UNITS[unit]))


def _boundary_flags(text: str, is_boundary: Callable) -> Iterator[np.ndarray]:
    for start in range(0, len(text) + 1, CHUNK_SIZE):
        chars = code_points(text[max(start - 1, 0) : start + CHUNK_SIZE])
        start_flag = np.ones(int(start == 0), bool)
        end_flag = np.ones(int(0 < len(text) < start + CHUNK_SIZE), bool)
        yield np.concatenate([start_flag, is_boundary(chars[:-1], chars[1:]), end_flag])


def _select_split_points(offsets: BoundarySet, *draws: int) -> list[int]:
    """Return the unit count followed by the sampled offsets in ascending order."""
    return [
        len(offsets) - 1,
        *sorted(offsets.select(draw % len(offsets)) for draw in draws),
    ]

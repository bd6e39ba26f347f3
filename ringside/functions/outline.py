"""Extract a page's structure: its tag paths and the landmarks that locate its text nodes.

Like selector matches, both are computed once per template and cached.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

from pyspark import cloudpickle

from ringside.functions import markup
from ringside.functions.markup import (
    MARKUP,
    NUMBER_BYTES,
    Element,
    BoundedCache,
    read,
    shape_of,
    estimate_template_bytes,
    make_template_cache,
    find_text_positions,
    build_tree,
)

# Pickle these modules by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An outline uses far more memory than its page, so outlines of large pages are not cached.
_MAX_CACHED_PARTS = 2000

# Approximate memory use per landmark in an outline, excluding its ``wording`` string.
_LANDMARK_BYTES = 450


class TagPathHasher:
    """Compute the sorted 64-bit hashes of a page's distinct root-to-element tag paths."""

    def __init__(self):
        self._shapes = BoundedCache(shape_of, 4096)
        self._paths = make_template_cache(_path_hashes, 512, _estimate_paths_bytes)

    def __call__(self, html: str) -> list[int]:
        return self._paths[tuple(map(self._shapes.__getitem__, MARKUP.findall(html)))]


def _path_hashes(shapes: tuple[str, ...]) -> list[int]:
    nodes = [(build_tree(shapes), bytes(8))]
    for parent, path_hash in nodes:
        for child in parent.children:
            nodes.append(
                (
                    child,
                    blake2b(path_hash + child.name.encode(), digest_size=8).digest(),
                )
            )
    return sorted(
        {int.from_bytes(path_hash, signed=True) for _, path_hash in nodes[1:]}
    )


def _estimate_paths_bytes(shapes: tuple[str, ...], hashes: list[int]) -> int:
    return estimate_template_bytes(shapes) + NUMBER_BYTES * len(hashes)


class Landmark(NamedTuple):
    """A text node locator. ``wording`` has one ``{}`` placeholder per page label in ``labels``."""

    wording: str
    labels: list[str]


class _Outline(NamedTuple):
    """A template's selected text nodes, and its landmarks with their label positions."""

    picked: list[int | None]
    by_place: dict[int, list[tuple[str, list[int]]]]
    by_wording: dict[str, list[tuple[int, list[int]]]]


class OutlinedPage(NamedTuple):
    """A tokenized page and its outline. Text nodes are identified by position in ``parts``."""

    parts: list[str]
    outline: _Outline

    def text(self, pos: int | None) -> str | None:
        """Return the stripped text at a position."""
        return None if pos is None else "".join(read(self.parts, [pos], None)).strip()

    def landmarks(self, pos: int) -> list[Landmark]:
        """Return the landmarks that describe a position."""
        return [
            Landmark(wording, list(map(self.text, label_positions)))
            for wording, label_positions in self.outline.by_place.get(pos, ())
        ]

    def find(self, landmark: Landmark) -> int | None:
        """Return the position matching the landmark, or None if there is no unique match."""
        positions = [
            pos
            for pos, label_positions in self.outline.by_wording.get(
                landmark.wording, ()
            )
            if list(map(self.text, label_positions)) == landmark.labels
        ]
        return positions[0] if len(positions) == 1 else None


class Outliner:
    """Build page outlines, recording the text node selected by each (selector, index) pair."""

    def __init__(self, indexed_selectors: Sequence[tuple[str, int]]):
        self._picks = indexed_selectors
        self._shapes = BoundedCache(shape_of, 4096)
        self._outlines = make_template_cache(
            self._outline, 256, _estimate_outline_bytes
        )

    def __call__(self, html: str) -> OutlinedPage:
        parts = MARKUP.split(html)
        shapes = tuple(map(self._shapes.__getitem__, parts[1::2]))
        get_outline = (
            self._outline
            if len(parts) > _MAX_CACHED_PARTS
            else self._outlines.__getitem__
        )
        return OutlinedPage(parts, get_outline((shapes, bytes(map(bool, parts)))))

    def _outline(self, template: tuple[tuple[str, ...], bytes]) -> _Outline:
        root = build_tree(template[0])
        nonempty_mask = template[1]
        outline = _Outline([], defaultdict(list), defaultdict(list))
        matches = find_text_positions(root, [selector for selector, _ in self._picks])
        for positions, (_, index) in zip(matches, self._picks):
            positions = [pos for pos in positions if nonempty_mask[pos]]
            outline.picked.append(positions[index] if index < len(positions) else None)
        for pos, wording, label_positions in _find_landmarks(root, nonempty_mask):
            outline.by_place[pos].append((wording, label_positions))
            outline.by_wording[wording].append((pos, label_positions))
        return outline


def _estimate_outline_bytes(
    template: tuple[tuple[str, ...], bytes], outline: _Outline
) -> int:
    wordings = (
        wording for landmarks in outline.by_place.values() for wording, _ in landmarks
    )
    landmark_bytes = sum(
        _LANDMARK_BYTES + sys.getsizeof(wording) for wording in wordings
    )
    return estimate_template_bytes(template[0]) + len(template[1]) + landmark_bytes


def _find_landmarks(
    root: Element, nonempty_mask: bytes
) -> Iterator[tuple[int, str, list[int]]]:
    """Yield landmarks for each text node from its preceding label, table heading and CSS class.

    A class landmark includes the count of such text nodes, so it stops matching if one is removed.
    """
    by_class = defaultdict(list)
    by_heading = defaultdict(list)
    queue = [(root, "", None)]
    for element, scope, heading in queue:
        text_positions = {pos for pos in element.texts if nonempty_mask[pos]}
        scope = next((f".{name} " for name in element.classes.split()), scope)
        by_class[scope + element.name] += text_positions
        if isinstance(heading, tuple):
            by_heading[element.name, heading] += text_positions
        yield from _find_label_landmarks(element, text_positions, nonempty_mask)
        columns = _find_column_headings(element) if element.name == "table" else heading
        for i, child in enumerate(element.children):
            is_cell = element.name == "tr" and isinstance(columns, dict)
            queue.append((child, scope, columns.get(i) if is_cell else columns))
    for path, positions in by_class.items():
        for i, pos in enumerate(sorted(positions)):
            yield pos, f"text {i} of the {len(positions)} in {path}", []
    for (name, label_positions), positions in by_heading.items():
        for i, pos in enumerate(sorted(positions)):
            yield pos, f"{name} text {i} under {{}} in the table that starts with {{}}", [
                *label_positions
            ]


def _find_label_landmarks(
    parent: Element, text_positions: set[int], nonempty_mask: bytes
) -> Iterator[tuple[int, str, list[int]]]:
    nodes = sorted(
        [
            *((pos, None) for pos in text_positions),
            *((c.tag, c) for c in parent.children),
        ]
    )
    label, text_offset = None, 0
    for pos, element in nodes:
        if label and element:
            for i, text_pos in enumerate(
                pos for pos in element.texts if nonempty_mask[pos]
            ):
                yield text_pos, f"text {i} of the {element.name} after the element reading {{}}", label
        elif label:
            yield pos, f"text {text_offset} after the element reading {{}}", label
        text_offset = 0 if element else text_offset + 1
        if element:
            label = None if element.children else element.texts[:1]


def _find_column_headings(table: Element) -> dict[int, tuple[int, int]]:
    """Map each column index to the positions of its heading and the table's first heading."""
    rows = (
        row
        for child in table.children
        for row in (child, *child.children)
        if row.name == "tr"
    )
    cells = next((row.children for row in rows), [])
    positions = {
        i: cell.texts[0]
        for i, cell in enumerate(cells)
        if cell.name == "th" and cell.texts
    }
    first_pos = min(positions.values(), default=0)
    return {i: (pos, first_pos) for i, pos in positions.items()}

"""Extract text and attributes from a page of possibly malformed HTML.

Sites render varying text into a few templates, so each page is split into tags and the text between
them. Selectors are matched once per distinct tag sequence, and later pages with the same sequence
reuse the cached positions.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html import entities, unescape
from itertools import count
from operator import attrgetter
from sys import getsizeof
from typing import NamedTuple

# Void elements, elements with an optional end tag, and raw text elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
_RAW_TEXT_TAGS = ("script", "style")

# Memory budgets for each tag cache and each template cache.
_TAG_CACHE_BYTES = 512 << 10
_TEMPLATE_CACHE_BYTES = 32 << 20

# Approximate memory use of an int in a list, and of a row's field excluding its positions.
NUMBER_BYTES = 44
_FIELD_BYTES = 150

_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_RAW_TEXT_ELEMENTS = "|".join(
    rf"(?i:{name})(?=[\s/>]){_TAG_REST}(?:[^<]++|<(?!/(?i:{name})[\s/>]|/?\w*+\Z))*+"
    for name in _RAW_TEXT_TAGS
)
MARKUP = re.compile(
    rf"""(<(?:
        /\w++> | [a-rt-z]\w*+>      # the commonest tags, tried first
      | {_RAW_TEXT_ELEMENTS}        # a start tag with all its raw text
      | /?[a-zA-Z]{_TAG_REST}>?     # any other tag, perhaps cut off
      | !--.*?(?:-->|\Z) | [!?][^>]*+>? | /?\Z
    ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(rf"<(/?[a-zA-Z][^\s/>]*+)({_TAG_REST})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]+[;=]?))", re.ASCII)
_SELECTOR_STEP = re.compile(
    r"\s*(>?)\s*(?=[^\s>])([\w-]+|\*)?((?:\.[\w-]+)*)(?::nth-child\((\d+)\))?"
)


class FieldSelector(NamedTuple):
    """Selects the direct text nodes, or one attribute, of every element matching a selector.

    Selectors are the CSS subset ``tag.class:nth-child(n)``, with descendant (space) and child
    (``>``) combinators. An empty selector matches the enclosing row element itself.
    """

    selector: str
    attribute: str | None = None


class _SelectorStep(NamedTuple):
    child_only: bool
    name: str | None
    classes: frozenset[str]
    position: int | None


@dataclass(eq=False, slots=True)
class Element:
    """A node in the element tree. ``tag`` and ``texts`` are indices into the page's split parts."""

    name: str
    classes: str
    position: int
    tag: int
    texts: list[int]
    children: list["Element"]


class BoundedCache(dict):
    """A cache that clears itself when full and, unlike ``lru_cache``, can be pickled for workers.

    An entry may hold a whole script or every tag of a long page, so the cache is full at either
    ``size`` entries or ``budget`` bytes. ``weigh`` estimates the bytes for a key and its value.
    """

    def __init__(
        self,
        compute: Callable,
        size: int,
        weigh: Callable[..., int] = lambda key, value: len(key),
        budget: int = _TAG_CACHE_BYTES,
    ):
        self.compute = compute
        self.size = size
        self.weigh = weigh
        self.budget = budget
        self.held = 0

    def __missing__(self, key):
        if len(self) >= self.size or self.held >= self.budget:
            self.clear()
            self.held = 0
        self[key] = value = self.compute(key)
        self.held += self.weigh(key, value)
        return value


def make_template_cache(
    compute: Callable, size: int, weigh: Callable[..., int]
) -> BoundedCache:
    """Create a cache for values computed once per page template."""
    return BoundedCache(compute, size, weigh, _TEMPLATE_CACHE_BYTES)


def estimate_template_bytes(shapes: tuple[str, ...]) -> int:
    """Return an upper bound on the memory retained by a template's tag names and classes."""
    return getsizeof(shapes) + sum(map(getsizeof, shapes))


class RowExtractor:
    """Extract one tuple per element matching ``rows``, with a list of strings for each field.

    Without ``rows`` the whole page is one row. Whitespace-only text nodes are kept, entities are
    decoded and nothing is stripped. Implied elements are never inserted, and a truncated page is
    parsed up to the end of its input.
    """

    def __init__(self, fields: Sequence[FieldSelector], rows: str = ""):
        self._row_steps = _parse_selector(rows)
        self._fields = [
            (_parse_selector(f.selector), f.attribute and f.attribute.lower())
            for f in fields
        ]
        self._shapes = BoundedCache(shape_of, 4096)
        self._layouts = make_template_cache(self._locate, 512, _estimate_layout_bytes)

    def __call__(self, html: str) -> list[tuple[list[str], ...]]:
        parts = MARKUP.split(html)
        layout = self._layouts[tuple(map(self._shapes.__getitem__, parts[1::2]))]
        return [
            tuple(
                [
                    read(parts, positions, attr) if positions else []
                    for positions, attr in row
                ]
            )
            for row in layout
        ]

    def _locate(
        self, shapes: tuple[str, ...]
    ) -> list[list[tuple[list[int], str | None]]]:
        layout = []
        for row in _select(self._row_steps, {(): [build_tree(shapes)]}):
            cache = {(): [row]}
            layout.append(
                [
                    (_places(_select(steps, cache), attr), attr)
                    for steps, attr in self._fields
                ]
            )
        return layout


def _estimate_layout_bytes(shapes: tuple[str, ...], layout: list[list[tuple]]) -> int:
    sizes = (
        _FIELD_BYTES + NUMBER_BYTES * len(positions)
        for row in layout
        for positions, _ in row
    )
    return estimate_template_bytes(shapes) + sum(sizes)


def find_text_positions(root: Element, selectors: Sequence[str]) -> list[list[int]]:
    """Return, per selector, the positions in the page's parts where its matches may have text."""
    cache = {(): [root]}
    return [
        _places(_select(_parse_selector(selector), cache), None)
        for selector in selectors
    ]


def _parse_selector(selector: str) -> tuple[_SelectorStep, ...]:
    steps, rest = [], selector.rstrip()
    while rest:
        match = _SELECTOR_STEP.match(rest)
        rest = rest[match.end() :] if match else rest
        if not match or rest[:1].strip() not in ("", ">"):
            raise ValueError(f"Unsupported selector: {selector!r}")
        combinator, name, classes, position = match.groups()
        name = None if name in (None, "*") else name.lower()
        position = position and int(position)
        steps.append(
            _SelectorStep(
                bool(combinator), name, frozenset(classes.split(".")[1:]), position
            )
        )
    return tuple(steps)


def shape_of(markup: str) -> str:
    """Reduce a tag to what selectors match on: ``name classes``, ``name/ classes`` or ``/name``."""
    tag = _TAG.match(markup)
    if not tag:
        return ""
    is_self_closing = tag[2] == "/" or tag[2].endswith((" /", '"/', "'/"))
    return (
        f"{tag[1].lower()}{'/' * is_self_closing} {_get_attribute(tag, 'class') or ''}"
    )


def _get_attribute(tag: re.Match, attribute: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(tag[2]):
        if name.lower() == attribute:
            return _ENTITY.sub(
                _decode_entity, double_quoted or single_quoted or unquoted
            )
    return None


def _decode_entity(entity: re.Match) -> str:
    # In an attribute, "&copy=1" is a query parameter and not an entity.
    return (
        entity[0]
        if entity[1] and entity[1] not in entities.html5
        else unescape(entity[0])
    )


def build_tree(shapes: tuple[str, ...]) -> Element:
    root, unclosed = _nest_elements(shapes, frozenset())
    return _nest_elements(shapes, unclosed)[0] if unclosed else root


def _nest_elements(
    shapes: tuple[str, ...], auto_closed: frozenset[int]
) -> tuple[Element, frozenset[int]]:
    """Return the element tree and the positions of elements that omit their optional end tag.

    Elements in ``auto_closed`` are implicitly closed by the next start tag with the same name.
    """
    stack = [Element("", "", 0, 0, [0], [])]
    unclosed = set()
    depths_by_name = defaultdict(list)
    for pos, shape in zip(count(1, 2), shapes):
        raw_name, _, classes = shape.partition(" ")
        name = raw_name.strip("/")
        is_end_tag = raw_name[:1] == "/"
        open_depths = depths_by_name[name]
        if open_depths and (is_end_tag or stack[open_depths[-1]].tag in auto_closed):
            depth = open_depths[-1]
            unclosed.discard(stack[depth].tag)
            while len(stack) > depth:
                depths_by_name[stack.pop().name].pop()
        if name and not is_end_tag:
            siblings = stack[-1].children
            text_positions = [pos] if name in _RAW_TEXT_TAGS else []
            siblings.append(
                Element(name, classes, len(siblings) + 1, pos, text_positions, [])
            )
            if name == raw_name and name not in _VOID_TAGS:
                open_depths.append(len(stack))
                stack.append(siblings[-1])
                if name in _OPTIONAL_END_TAGS:
                    unclosed.add(pos)
        stack[-1].texts.append(pos + 1)
    return stack[0], frozenset(unclosed)


def _select(
    steps: tuple[_SelectorStep, ...], known: dict[tuple, list[Element]]
) -> list[Element]:
    """Return matching elements in document order. ``known`` memoizes shared selector prefixes."""
    if steps not in known:
        child_only, name, classes, position = steps[-1]
        parents = _select(steps[:-1], known)
        candidates_key = (*steps[:-1], child_only)
        if candidates_key not in known:
            known[candidates_key] = _get_descendants(parents, child_only)
        known[steps] = [
            element
            for element in known[candidates_key]
            if (name is None or name == element.name)
            and (position is None or position == element.position)
            and classes.issubset(element.classes.split())
        ]
    return known[steps]


def _get_descendants(parents: list[Element], child_only: bool) -> list[Element]:
    """Return the parents' children, or all descendants, deduplicated and in document order."""
    descendants = [child for parent in parents for child in parent.children]
    if not child_only:
        expanded = set(parents)
        for element in descendants:
            if element not in expanded:
                descendants += element.children
    return sorted(descendants, key=attrgetter("tag"))


def _places(elements: list[Element], attribute: str | None) -> list[int]:
    if attribute:
        return [element.tag for element in elements if element.name]
    return sorted(pos for element in elements for pos in element.texts)


def read(parts: list[str], positions: list[int], attribute: str | None) -> list[str]:
    if attribute:
        values = (
            _get_attribute(_TAG.match(parts[pos]), attribute) for pos in positions
        )
        return [value for value in values if value is not None]
    # Odd positions are scripts and styles, whose raw text is stored with their start tag.
    return [
        text
        for pos in positions
        if (text := _TAG.sub("", parts[pos], 1) if pos % 2 else unescape(parts[pos]))
    ]

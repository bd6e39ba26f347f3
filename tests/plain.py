"""Unoptimized single-machine reference implementations used to verify the Spark jobs."""

import csv
import io
import re
from collections import Counter
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

from ringside.functions.text import MISSING_TOKENS
from ringside.plans import layout
from ringside.schemas import RAW_FIGHT_COLUMNS

_URL_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?",
    re.S,
)


def _is_http_url(scheme, authority) -> bool:
    host = (authority or "").rpartition("@")[2].partition(":")[0]
    return (scheme or "").lower() in ("http", "https") and bool(host)


def url_key(url):
    if url is None:
        return None
    scheme, authority, path, query, _ = _URL_PATTERN.fullmatch(url.strip()).groups()
    if not _is_http_url(scheme, authority):
        return None
    user, at, host = authority.rpartition("@")
    query = "&".join(sorted(param for param in (query or "").split("&") if param))
    return f"{scheme.lower()}://{user}{at}{host.lower()}{path or '/'}{query and '?'}{query}"


def _remove_dot_segments(path: str) -> str:
    normalized = ""
    while path:
        segment = re.match(r"/?[^/]*", path)[0]
        path = path[len(segment) :]
        if segment in ("/.", "/.."):
            path = path or "/"
            normalized = (
                normalized.rpartition("/")[0] if segment == "/.." else normalized
            )
        else:
            normalized += segment
    return normalized


def resolve_url(base, href):
    if href is None:
        return None
    scheme, authority, path, query, fragment = _URL_PATTERN.fullmatch(
        href.strip()
    ).groups()
    base_scheme, base_authority, base_path, base_query, _ = _URL_PATTERN.fullmatch(
        base or ""
    ).groups()
    if scheme or authority is not None:
        path = _remove_dot_segments(path)
    else:
        authority = base_authority
        if not path:
            path = base_path
            query = base_query if query is None else query
        else:
            base_dir = (
                "" if path.startswith("/") else base_path.rpartition("/")[0] + "/"
            )
            path = _remove_dot_segments(base_dir + path)
    scheme = scheme or base_scheme
    if not _is_http_url(scheme, authority):
        return None
    suffix = (f"?{query}" if query else "") + (f"#{fragment}" if fragment else "")
    return f"{scheme.lower()}://{authority}{path}{suffix}"


class Node:
    def __init__(self, name=None, attributes=(), parent=None):
        self.name = name
        self.parent = parent
        self.n_children = 0
        self.attributes = {name: value or "" for name, value in reversed(attributes)}
        if parent:
            parent.n_children += 1
            self.position = parent.n_children

    def fits(self, steps: list[str], scope: "Node") -> bool:
        """Match CSS selector steps from right to left, backtracking over ancestors."""
        if not steps or self is scope or not self.parent:
            return not steps and self is scope
        *ancestor_steps, step = steps
        tag_and_classes, _, position = step.rstrip(")").partition(":nth-child(")
        name, *classes = tag_and_classes.split(".")
        if name not in ("", "*", self.name) or position not in ("", str(self.position)):
            return False
        if not set(classes) <= set(self.attributes.get("class", "").split()):
            return False
        if ancestor_steps[-1:] == [">"]:
            return self.parent.fits(ancestor_steps[:-1], scope)
        return any(
            ancestor.fits(ancestor_steps, scope) for ancestor in self.parent.lineage()
        )

    def lineage(self) -> list["Node"]:
        return [self, *(self.parent.lineage() if self.parent else [])]


class Page(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = self.open = Node()
        self.nodes, self.text_nodes = [self.root], []
        self.feed(re.sub(r"<[^>]*\Z", "", html))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("p", "li", "td"):
            self.handle_endtag(tag)
        self.nodes.append(Node(tag, attrs, self.open))
        if tag not in ("base", "br", "hr", "img", "input", "link", "meta"):
            self.open = self.nodes[-1]

    def handle_endtag(self, tag):
        self.open = next(
            (n.parent for n in self.open.lineage() if n.name == tag), self.open
        )

    def handle_data(self, data):
        self.text_nodes.append((self.open, data))

    def select(self, selector: str, scope=None) -> list[Node]:
        return [
            node
            for node in self.nodes
            if node.fits(selector.split(), scope or self.root)
        ]

    def texts(self, selector: str, scope=None) -> list[str]:
        matched_nodes = set(self.select(selector, scope))
        return [text for parent, text in self.text_nodes if parent in matched_nodes]

    def pick(self, selector: str, index: int = 0, scope=None):
        texts = self.texts(selector, scope)
        return texts[index].strip() if index < len(texts) else None

    def values(self, field_specs) -> dict:
        return {
            name: self.pick(spec.selector, spec.index)
            for name, spec in field_specs.items()
        }

    def hrefs(self, selector: str) -> list[str]:
        return [
            n.attributes["href"]
            for n in self.select(selector)
            if "href" in n.attributes
        ]

    def links(self, selector: str, url) -> list[tuple]:
        """Return an (href, absolute URL) pair for each link matching the selector."""
        base = resolve_url(url, next(iter(self.hrefs("base")), None)) or url
        return [(href, resolve_url(base, href)) for href in self.hrefs(selector)]


parse_page = cache(Page)


def find_missing_fields(values: dict, field_specs) -> list[str]:
    return [
        name
        for name, spec in field_specs.items()
        if spec.required and values[name] is None
    ]


def is_usable(fetch: dict) -> bool:
    return fetch["status"] in range(200, 300) and fetch["html"] is not None


def latest_fetches(fetches) -> dict[str, dict]:
    ordered = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    return {key: fetch for fetch in ordered if (key := url_key(fetch["url"]))}


def current_pages(fetches, kind: str = "") -> dict[str, dict]:
    pages = latest_fetches(filter(is_usable, fetches))
    return {key: page for key, page in pages.items() if not kind or has_kind(key, kind)}


def has_kind(key, kind: str) -> bool:
    return bool(key and re.match(rf"\w+://[^/]+/{kind}/", key))


def seed_keys(seeds) -> list:
    return [
        url_key(seed["url_template"].replace("{p}", str(page + 1)))
        for seed in seeds
        if seed["url_template"] is not None
        for page in range(1 if seed["n_pages"] is None else seed["n_pages"])
    ]


class ReferenceCrawler:
    """Sequential breadth-first crawler that deduplicates pages by URL key."""

    def __init__(
        self, seeds, fetches, field_specs=layout.FIGHT_VALUES, skip_events=frozenset()
    ):
        self.pages = current_pages(fetches)
        self.seen = {None}
        self.event_links = []
        self.fights = []
        self.rejects = []
        self.funnel = []

        event_frontier, fight_frontier = [], []
        for _, fetch, _, _ in self._visit(
            "listing", [(k, None) for k in seed_keys(seeds)], {}
        ):
            for href, url in parse_page(fetch["html"]).links(
                layout.EVENT_LINKS.selector, fetch["url"]
            ):
                self.event_links.append((href,))
                event_frontier.append((url_key(url), None))
        for key, fetch, header, _ in sorted(
            self._visit("event", event_frontier, layout.EVENT_HEADER)
        ):
            if key not in skip_events:
                links = parse_page(fetch["html"]).links(
                    layout.WON_FIGHT_LINKS.selector, fetch["url"]
                )
                fight_frontier += [(url_key(url), header) for _, url in links]
        for _, fetch, values, header in self._visit(
            "fight", fight_frontier, field_specs
        ):
            self.fights.append(
                {"fight_link": fetch["url"].split("#")[0].strip()} | header | values
            )

    def _visit(self, level: str, links: list[tuple], field_specs) -> list[tuple]:
        accepted, counts = [], Counter()
        for key, context in links:
            if key in self.seen:
                continue
            self.seen.add(key)
            fetch = self.pages.get(key)
            if not fetch:
                counts["missing"] += 1
            elif missing_fields := find_missing_fields(
                values := parse_page(fetch["html"]).values(field_specs), field_specs
            ):
                counts["rejected"] += 1
                self.rejects.append((key, level, fetch["fetch_id"], missing_fields))
            else:
                accepted.append((key, fetch, values, context))
        outcomes = (counts["missing"], counts["rejected"], len(accepted))
        self.funnel.append((level, len(links), sum(outcomes), *outcomes))
        return accepted


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Return the CSV header and data records, stopping at an error such as an unclosed quote."""
    records = []
    try:
        for record in csv.reader(
            io.StringIO(content.removeprefix("\N{BOM}"), ""), strict=True
        ):
            records += [record] if record else []
    except csv.Error:
        pass
    return (records[0], records[1:]) if records else ([], [])


def column_names(header: list[str]) -> list[str]:
    return [name.strip().lower().replace(" ", "_") for name in header]


def parse_csv_records(content: str, required_columns=()) -> list[dict]:
    header, records = parse_csv(content)
    names = column_names(header)
    if len(set(names)) < len(names) or not set(required_columns) <= set(names):
        return []
    return [dict(zip(names, record)) for record in records if len(record) <= len(names)]


def _parse_long(text):
    return int(text) if text and -(2**63) <= int(text) < 2**63 else None


def clean_fight(raw: dict) -> dict:
    row = {
        c: None if raw.get(c) in MISSING_TOKENS else raw.get(c)
        for c in RAW_FIGHT_COLUMNS
    }
    row["referee"] = row["referee"] or "Unknown"
    try:
        row["date"] = datetime.strptime((row["date"] or "").strip(), "%B %d, %Y").date()
    except ValueError:
        row["date"] = None
    for name in filter(
        re.compile("round|kd|sig_(head|body|leg)").match, RAW_FIGHT_COLUMNS
    ):
        text, row[name] = (row[name] or "").strip(), 0
        if count_match := re.fullmatch(r"([+-]?[0-9]+)(\.0)?", text):
            row[name] = _parse_long(count_match[1]) or 0
        elif name.startswith("sig") and (
            pair_match := re.fullmatch(r"([0-9]+) +of +([0-9]+)", text)
        ):
            row[name] = (
                _parse_long(pair_match[2]) is not None and _parse_long(pair_match[1])
            ) or 0
    for side in "12":
        strike_counts = (
            row[f"sig_{target}_{side}"] for target in ("head", "body", "leg")
        )
        row[f"total_sig_strikes_{side}"] = sum(strike_counts)
    for side in "12":
        text = row[f"ctrl_{side}"] or ""
        duration_match = re.fullmatch(r"\s*([+-]?[0-9]+)\s*:\s*([+-]?[0-9]+)\s*", text)
        seconds = duration_match and _parse_long(
            str(60 * int(duration_match[1]) + int(duration_match[2]))
        )
        row[f"ctrl_{side}_seconds"] = seconds if ":" in text else 0
    return row


def clean_and_deduplicate(rows) -> list[dict]:
    return list({tuple(row.values()): row for row in map(clean_fight, rows)}.values())


def connected_components(edges) -> list[tuple]:
    components = {}
    for a, b in edges:
        component_a = components.setdefault(a, {a})
        component_b = components.setdefault(b, {b})
        if component_a is not component_b:
            smaller, larger = sorted((component_a, component_b), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def bfs_depths(edges, start_nodes) -> dict:
    depths, depth = dict.fromkeys(start_nodes, 0), 0
    while frontier := {
        dst for src, dst in edges if depths.get(src) == depth and dst not in depths
    }:
        depth += 1
        depths |= dict.fromkeys(frontier, depth)
    return depths


def page_rank(nodes, edges) -> dict:
    out_degrees, scores = Counter(src for src, _ in edges), dict.fromkeys(
        nodes, 1 / len(nodes)
    )
    for _ in range(200):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degrees[src]
        scores = next_scores
    return scores

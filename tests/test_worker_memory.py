"""Tests for worker memory retained across pages. Each synthetic page has a unique template."""

import tracemalloc
from collections.abc import Callable, Iterable

import pytest

from ringside.functions.markup import RowExtractor, FieldSelector
from ringside.functions.outline import Outliner, TagPathHasher
from ringside.operators import extraction
from ringside.queries.harvest import (
    harvest_rejects,
    pages_to_update_feed,
    replay_live_crawl,
)
from ringside.queries.links import plan_next_crawl
from ringside.queries.pages import event_headers, fight_participants

MAX_PEAK_BYTES = 40 << 20
PAGE_QUERIES = [
    replay_live_crawl,
    pages_to_update_feed,
    fight_participants,
    harvest_rejects,
    event_headers,
    plan_next_crawl,
]


def measure_peak_bytes(extractor: Callable, html_pages: Iterable[str]) -> int:
    tracemalloc.start()
    try:
        for html in html_pages:
            extractor(html)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def generate_long_class_pages() -> Iterable[str]:
    return (f'<p class="{n}{"c" * 300_000}">{n}</p>' for n in range(250))


@pytest.mark.parametrize("query", PAGE_QUERIES)
def test_query_memory_is_bounded_for_large_templates(
    spark, data_dir, monkeypatch, query
):
    extractors = []
    flat_map_pages = extraction.flat_map_pages

    def flat_map_pages_spy(pages, extractor, *args):
        extractors.append(extractor)
        return flat_map_pages(pages, extractor, *args)

    monkeypatch.setattr(extraction, "flat_map_pages", flat_map_pages_spy)
    query(spark, data_dir)
    assert (
        max(
            measure_peak_bytes(extractor, generate_long_class_pages())
            for extractor in extractors
        )
        < MAX_PEAK_BYTES
    )


def test_extraction_is_correct_across_cache_resets():
    extractor = RowExtractor([FieldSelector("p")])
    assert list(map(extractor, generate_long_class_pages())) == [
        [([str(n)],)] for n in range(250)
    ]


def test_outliner_memory_is_bounded_for_long_tables():
    table = "<table><tr><th>a</th></tr>" + "<tr><td>x<b>y</b>z</td></tr>" * 150
    html_pages = (f"<x{n}>{table}" for n in range(250))
    assert measure_peak_bytes(Outliner([("td", 0)]), html_pages) < MAX_PEAK_BYTES


def test_outliner_and_tag_path_hasher_memory_is_bounded_for_large_templates():
    assert (
        measure_peak_bytes(Outliner([("p", 0)]), generate_long_class_pages())
        < MAX_PEAK_BYTES
    )
    assert (
        measure_peak_bytes(TagPathHasher(), generate_long_class_pages())
        < MAX_PEAK_BYTES
    )

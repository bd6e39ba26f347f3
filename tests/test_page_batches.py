"""Test that worker memory stays bounded on a large fetch log for any session Arrow batch size."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringside.operators import extraction
from ringside.queries.harvest import harvest_rejects, pages_to_update_feed
from ringside.queries.links import plan_next_crawl
from ringside.queries.pages import event_headers, fight_participants
from ringside.session import limit_arrow_batch_size

BATCH_SIZE_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BYTES = 20 << 20
PAGES_PER_KIND, PAGE_CHARS = 2000, 20_000


@pytest.fixture(scope="module")
def padded_dir(data_dir, tmp_path_factory) -> str:
    """Copy the crawl tables, adding 40 MB each of synthetic event and fight pages."""
    output_dir = tmp_path_factory.mktemp("padded")
    filler_pages = [
        {
            "fetch_id": 10**12 + n,
            "url": f"http://filler.example/{kind}/{n}",
            "fetched_at": datetime(2025, 1, 1),
            "status": 200,
            "html": f"filler {n}".ljust(PAGE_CHARS),
        }
        for n, kind in enumerate(["event", "fight"] * PAGES_PER_KIND)
    ]
    for name, rows in {
        "fetched_pages": filler_pages,
        "crawl_starts": [],
        "found_links": [],
    }.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet", compression="zstd")
    return str(output_dir)


@pytest.fixture
def parsed_within_bound(spark, monkeypatch):
    """Count the filler pages parsed while the worker's Arrow allocation is below ``MAX_BYTES``."""
    parsed_count = spark.sparkContext.accumulator(0)
    original_flat_map_pages = extraction.flat_map_pages

    def instrumented_flat_map_pages(pages_df, parse_fn, *args):
        def count_and_parse(html):
            if html.startswith("filler") and pa.total_allocated_bytes() < MAX_BYTES:
                parsed_count.add(1)
            return parse_fn(html)

        return original_flat_map_pages(pages_df, count_and_parse, *args)

    monkeypatch.setattr(extraction, "flat_map_pages", instrumented_flat_map_pages)
    return parsed_count


@pytest.mark.parametrize(
    ("given", "expected"), [("1g", "2097152"), ("64m", "2097152"), ("512k", "512k")]
)
def test_limit_arrow_batch_size_caps_only_larger_values(
    spark, settings, given, expected
):
    settings(BATCH_SIZE_CONFIG_KEY, given)
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SIZE_CONFIG_KEY) == expected


@pytest.mark.parametrize(
    ("query", "n_kinds"),
    [
        (pages_to_update_feed, 2),
        (fight_participants, 1),
        (harvest_rejects, 2),
        (event_headers, 1),
        (plan_next_crawl, 2),
    ],
)
def test_worker_memory_is_bounded_with_large_session_batch_size(
    spark, settings, padded_dir, parsed_within_bound, query, n_kinds
):
    settings(BATCH_SIZE_CONFIG_KEY, "64m")
    assert query(spark, padded_dir).collect()
    assert parsed_within_bound.value == n_kinds * PAGES_PER_KIND


@pytest.mark.parametrize("query", [fight_participants, event_headers])
def test_worker_memory_is_bounded_when_batch_size_increases_after_query_is_built(
    spark, settings, padded_dir, parsed_within_bound, query
):
    result_df = query(spark, padded_dir)
    settings(BATCH_SIZE_CONFIG_KEY, "64m")
    assert result_df.collect()
    assert parsed_within_bound.value == PAGES_PER_KIND


def test_flat_map_pages_preserves_row_alignment_in_sliced_batches(spark, settings):
    html_expr = "IF(id % 7 = 0, NULL, rpad(string(id % 300), IF(id = 500, 5000000, 10000), ' ')) AS html"
    pages_df = spark.range(1002, numPartitions=1).selectExpr("id", html_expr)
    result_df = extraction.flat_map_pages(
        pages_df, lambda html: [(html.strip(), len(html))], "text string, n long"
    )
    settings(BATCH_SIZE_CONFIG_KEY, "64m")
    assert result_df.collect() == [
        (n, 0, str(n % 300), 5_000_000 if n == 500 else 10_000)
        for n in range(1002)
        if n % 7
    ]

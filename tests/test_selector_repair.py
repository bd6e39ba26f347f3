"""Tests for selector repair. The shop pages and layout changes are synthetic."""

import re
from html import unescape

import pyarrow.parquet as pq

from ringside import cli
from ringside.operators.extraction import TextField
from ringside.operators.induction import extract_with_repairs, repair_selectors
from ringside.plans import layout
from ringside.plans.discovery import run_repair_selectors, run_salvage_fights
from ringside.queries.streams import stream_repaired_pages
from ringside.streaming.pages import read_repaired_log, read_scrape_rejects
from tests import plain
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import (
    SITE_URL,
    make_event_page,
    make_fetch,
    make_fight_page,
    make_listing_page,
    start,
)

LABELS = {"round": "Round:", "time": "Time:", "time_format": "Time format:"}
HEADINGS = {"kd": "KD", "sig_str": "Sig.", "total_str": "All"}
FIELD_SELECTORS = {
    "title": TextField("body > h1"),
    "price": TextField("body > p:nth-child(2)", 1),
    "maker": TextField("body > p:nth-child(3) > a"),
    "stock": TextField("table > tbody td:nth-child(2)"),
}


def extract_ground_truth(html: str) -> dict[str, str]:
    """Extract the expected values from a fight page using its labels and table headings."""
    values = {}
    for field, label in LABELS.items():
        if match := re.search(rf">{label}</\w+>([^<]+)", html):
            values[field] = match[1]
    table = next(
        (part for part in re.split("(?i)</?table>", html) if ">KD<" in part), ""
    )
    cells = dict(
        zip(re.findall("(?i)<th>([^<]*)", table), re.split("(?i)<td>", table)[1:])
    )
    for prefix, heading in HEADINGS.items():
        texts = re.findall("(?i)<p>([^<]+)", cells.get(heading, ""))
        values |= zip((f"{prefix}_1", f"{prefix}_2"), texts)
    return {field: unescape(text).strip() for field, text in values.items()}


def make_shop_page(n: int, maker: bool = True) -> str:
    link = f"<a>Maker {n % 7}</a>" if maker else ""
    return f"""<body><h1 class="name">Item {n}</h1><p> <b>Price {{}}:</b> {n}.99&nbsp;</p>
        <p><b>Made by:</b>{link}</p><p><b>Sold by:</b><a>Shop {n % 3}</a></p>
        <table><thead><tr><th>Size<th>Stock<th>Sold</tr></thead>
        <tbody><tr><td>M<td>{n % 5}<td>{n % 4}</tr></tbody></table></body>"""


def redesign_page(html: str) -> str:
    """Wrap the content in <main>, add a banner and a table column, and drop the <tbody> tag."""
    html = html.replace("<body>", "<body><main><div>Sale</div>").replace("<tbody>", "")
    return html.replace("<th>Stock", "<th>Colour<th>Stock").replace(
        "<td>M", "<td>M<td>red"
    )


def test_repair_recovers_missing_fight_values(spark, data_root, tmp_path):
    fetches = pq.read_table(data_root / "sf0.01/fetched_pages.parquet").to_pylist()
    ground_truth = {
        (key, field): extract_ground_truth(page["html"]).get(field)
        for key, page in plain.current_pages(fetches, "fight").items()
        for field, value in plain.Page(page["html"]).values(layout.FIGHT_VALUES).items()
        if value is None
    }
    rows = run_repair_selectors(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(ground_truth)
    assert all((row.value is None) == (row.selector is None) for row in rows)
    matches = [
        row.value == ground_truth[row[:2]] for row in rows if row.value is not None
    ]
    n_recoverable = sum(value is not None for value in ground_truth.values())
    assert n_recoverable > 100 and sum(matches) >= 0.98 * max(
        n_recoverable, len(matches)
    )


def test_repair_handles_redesign_without_false_positives(spark):
    pages = [(n, make_shop_page(n)) for n in range(80)] + [
        (80, make_shop_page(80, maker=False)),
        (81, ""),
    ]
    pages += [(82, redesign_page(make_shop_page(82))), (83, None)]
    repair = repair_selectors(
        spark.createDataFrame(pages, "page long, html string"), FIELD_SELECTORS, "page"
    )
    assert_rows_equal(
        repair.values,
        [
            (80, "maker", None, None),
            *((81, field, None, None) for field in FIELD_SELECTORS),
            (82, "title", "Item 82", "text 0 of the 1 in .name h1"),
            (82, "price", "82.99", 'text 0 after the element reading "Price {}:"'),
            (
                82,
                "maker",
                "Maker 5",
                'text 0 of the a after the element reading "Made by:"',
            ),
            (
                82,
                "stock",
                "2",
                'td text 0 under "Stock" in the table that starts with "Size"',
            ),
        ],
    )
    for selector in repair.selectors.filter("field = 'price'").collect():
        assert selector.support + selector.n_held_out == 81 and selector.n_held_out > 10
        assert selector.score == selector.precision == 1 and selector.accepted

    next_batch = spark.createDataFrame(pages[79:], "page long, html string")
    assert_rows_equal(
        extract_with_repairs(next_batch, FIELD_SELECTORS, repair.selectors),
        [
            (79, "Item 79", "79.99", "Maker 2", "4", []),
            (80, "Item 80", "80.99", None, "0", []),
            (81, None, None, None, None, []),
            (82, "Item 82", "82.99", "Maker 5", "2", list(FIELD_SELECTORS)),
        ],
    )


def test_selector_with_low_held_out_precision_is_rejected(spark):
    def make_page(n: int, list_tag: str = "ul") -> str:
        items = ["<li><b>Net:</b>1</li>", "<li><b>Gross:</b>2</li>"][
            :: 1 if n % 2 else -1
        ]
        return f"<{list_tag}>{''.join(items)}{'<li>more</li>' * (list_tag == 'ol')}</{list_tag}>"

    pages = [*((n, make_page(n)) for n in range(100)), (100, make_page(100, "ol"))]
    pages = spark.createDataFrame(pages, "page long, html string")
    fields = {"first": TextField("ul li")}
    repair = repair_selectors(pages, fields, "page")
    assert_rows_equal(repair.values, [(100, "first", None, None)])
    assert repair.selectors.filter("NOT accepted AND precision < 0.8").count() == 2
    extracted = extract_with_repairs(
        pages.filter("page = 100"), fields, repair.selectors
    )
    assert_rows_equal(extracted, [(100, None, [])])
    assert_rows_equal(repair_selectors(pages.limit(0), fields, "page").values, [])


def test_salvage_matches_reference_harvest_of_original_site(spark, tmp_path):
    pages = {f"/fight/{n}": make_fight_page(f"Fighter {n}") for n in range(30)}
    pages |= {
        "/events?page=1": make_listing_page("/event/a"),
        "/event/a": make_event_page(*pages),
    }
    pages["/fight/1"] = pages["/fight/1"][:400]
    base_fetches = [make_fetch(n, *page) for n, page in enumerate(pages.items())]
    bad_fetches = [
        make_fetch(100, "/fight/0", pages["/fight/0"].replace("<i> <i>", "<i><i>"), 1),
        make_fetch(101, "/event/a", "<h1>Sorry</h1>", 1),
        *(make_fetch(n, "/busy", "<h1>Busy</h1>", status=503) for n in (102, 103)),
    ]
    base_dir = append_input_tables(
        spark,
        tmp_path,
        crawl_starts=[start()],
        fetched_pages=base_fetches + bad_fetches,
    )
    fights = plain.clean_and_deduplicate(
        plain.ReferenceCrawler([start()], base_fetches, layout.CLEANER_VALUES).fights
    )
    repaired_fields = {f"{SITE_URL}/fight/0": "round,time,time_format"}
    assert_rows_equal(
        run_salvage_fights(spark, base_dir, base_dir),
        [row | {"repaired": repaired_fields.get(row["fight_link"])} for row in fights],
    )
    assert_rows_equal(
        spark.read.parquet(f"{base_dir}/rejects")[["url_key"]],
        [(f"{SITE_URL}/fight/1",)],
    )


def test_stream_uses_stored_selectors_after_site_wide_redesign(spark, tmp_path):
    pages = {n: make_fight_page(f"Fighter {n}") for n in range(30)}
    original = [make_fetch(n, f"/fight/{n}", html) for n, html in pages.items()]
    training_dir = append_input_tables(spark, tmp_path / "old", fetched_pages=original)
    output_dir = f"{tmp_path}/log"
    cli.main(["repair-selectors", training_dir, training_dir])

    redesigned = [
        row | {"html": row["html"].replace("<i> <i>", "<i><i>")} for row in original
    ]
    for batch in (
        redesigned[:20],
        [*redesigned[15:], make_fetch(30, "/fight/30", "<h1>Sorry</h1>")],
    ):
        input_dir = append_input_tables(spark, tmp_path / "live", fetched_pages=batch)
        cli.main(["stream-repaired-log", input_dir, training_dir, output_dir])
    assert_rows_equal(
        read_repaired_log(spark, output_dir).drop("fetched_at", "url_key"),
        [
            (
                n,
                *plain.parse_page(html).values(layout.FIGHT_VALUES).values(),
                "round,time,time_format",
            )
            for n, html in pages.items()
        ],
    )
    assert_rows_equal(
        read_scrape_rejects(spark, output_dir).select("fetch_id"), [(30,)]
    )


def test_repaired_log_matches_ground_truth(spark, data_root):
    expected = {}
    for row in pq.read_table(data_root / "sf0.01/fetched_pages.parquet").to_pylist():
        if plain.is_usable(row) and plain.has_kind(plain.url_key(row["url"]), "fight"):
            parsed = plain.parse_page(row["html"]).values(layout.FIGHT_VALUES)
            ground_truth = extract_ground_truth(row["html"])
            recoverable = {
                name: ground_truth[name]
                for name in parsed
                if parsed[name] is None and name in ground_truth
            }
            if not plain.find_missing_fields(parsed | recoverable, layout.FIGHT_VALUES):
                expected[row["fetch_id"]] = (
                    parsed | recoverable | {"repaired": ",".join(recoverable) or None}
                )
    assert sum(bool(row["repaired"]) for row in expected.values()) > 20
    actual = stream_repaired_pages(spark, str(data_root / "sf0.01")).drop(
        "fetched_at", "url_key"
    )
    assert_rows_equal(
        actual, [{"fetch_id": fetch_id} | row for fetch_id, row in expected.items()]
    )

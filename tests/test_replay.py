import re
import string
from contextlib import suppress
from datetime import datetime
from urllib.parse import quote

from ringside import cli
from ringside.functions.urls import percent_encoded, url_key
from ringside.plans import jobs, layout
from ringside.sources.csv_tables import read_csv
from tests import plain, samples
from tests.helpers import assert_rows_equal, evaluate_expression, append_input_tables
from tests.samples import (
    SITE_URL,
    make_event_page,
    make_fetch,
    make_fight_page,
    make_listing_page,
)

UNRESERVED = string.ascii_letters + string.digits + "-._~"


def live_key(url: str | None) -> str | None:
    def normalize_encoding(match: re.Match) -> str:
        if not match[1]:
            return quote(match[0])
        return (
            char if (char := chr(int(match[1], 16))) in UNRESERVED else match[0].upper()
        )

    if not (key := plain.url_key(url)):
        return None
    origin, rest = re.fullmatch(r"(?s)(\w+://[^/]*)(.*)", key).groups()
    path, separator, query = re.sub(
        r"%([0-9a-fA-F]{2})| |[^\0-\x7f]", normalize_encoding, rest
    ).partition("?")
    return origin + path + separator + "&".join(sorted(query.split("&")))


def reference_live_crawl(seeds: list[dict], fetches: list[dict]) -> list[dict]:
    """Simulate a live crawl that requests URLs sequentially and follows redirects immediately."""
    sorted_fetches = sorted(
        fetches, key=lambda row: (row["fetched_at"], row["fetch_id"])
    )
    responses = {live_key(row["url"]): row for row in sorted_fetches}
    pages = {
        live_key(row["url"]): row for row in sorted_fetches if plain.is_usable(row)
    }
    seen = {None}

    def follow_redirects(key: str | None) -> tuple:
        for hops in range(21):
            response = responses.get(key)
            is_redirect = (
                key and response and response["status"] in (301, 302, 303, 307, 308)
            )
            target = is_redirect and live_key(
                plain.resolve_url(response["url"], response["redirect_to"])
            )
            if not target:
                return key, hops
            key = target
        return None, None

    def visit_pages(requests: list[tuple], fields) -> list[tuple]:
        resolved = {}
        for url, context in requests:
            key, hops = follow_redirects(live_key(url))
            if key not in seen and key in pages:
                resolved.setdefault(key, (context, []))[1].append(hops)
        seen.update(resolved)
        parsed = (
            (k, plain.parse_page(pages[k]["html"]).values(fields))
            for k in sorted(resolved)
        )
        return [
            (pages[k], row, *resolved[k])
            for k, row in parsed
            if not plain.find_missing_fields(row, fields)
        ]

    def extract_links(visits: list[tuple], selector: str) -> list[tuple]:
        links = (
            (plain.parse_page(p["html"]).links(selector, p["url"]), row)
            for p, row, *_ in visits
        )
        return [(url, row) for page_links, row in links for _, url in page_links]

    listings = visit_pages([(key, None) for key in plain.seed_keys(seeds)], {})
    events = visit_pages(
        extract_links(listings, layout.EVENT_LINKS.selector), layout.EVENT_HEADER
    )
    fights = visit_pages(
        extract_links(events, layout.WON_FIGHT_LINKS.selector), layout.CLEANER_VALUES
    )
    rows = []
    for page, values, header, hops in fights:
        link = {"fight_link": page["url"].split("#")[0].strip()}
        rows.append(plain.clean_fight(link | header | values) | {"hops": min(hops)})
        for date_format in ("%b %d, %Y", "%Y-%m-%d"):
            with suppress(ValueError):
                rows[-1]["date"] = datetime.strptime(header["date"], date_format).date()
    return rows


def make_redirect_fetches() -> list[dict]:
    fight_paths = (
        "/fight/zo%c3%ab b",
        "/old/2",
        "/fight/%32",
        "/old/3",
        "/old/e",
        "/loop",
        "/to/none",
    )
    pages = {
        "/list": make_listing_page("/old/e", "/event/z", "/start?p=1"),
        "/event/y": make_event_page(*fight_paths, "/go/4", "/go/3", date="Mar 2, 2024"),
        "/event/z": make_event_page(
            "/old/3", "/fight/%7e?b=%2f&a", date="2024-03-03", location="Z"
        ),
        "/fight/zoë%20b": make_fight_page("Zoë"),
        "/fight/~?%61&b=%2F": make_fight_page("Tilde"),
        "/old/3": make_fight_page("Before the move"),
    }
    redirects = {
        "/start?p=1": "list",
        "/old/e": "../event/%79",
        "/old/2": "/fight/2",
        "/old/3": "2x",
    }
    redirects |= {"/old/2x": "/fight/3"}
    rows = [make_fetch(0, path, html) for path, html in pages.items()]
    rows += [
        make_fetch(0, path, None, 1, status=301, redirect_to=target)
        for path, target in redirects.items()
    ]
    return [row | {"fetch_id": -1 - n} for n, row in enumerate(rows)]


def test_keys_are_percent_encoded(spark):
    suffixes = [f"/%{byte:02x}?%{byte:02X}&b" for byte in range(256)]
    suffixes += [
        "/a b/é😀?z=ü&%7a=a&a+b",
        "/100%?%%34%31&%4",
        "/%zz%e",
        "/a\tb\n?x?y",
        "/?",
        "é/é",
    ]
    urls = [None, *(SITE_URL + suffix for suffix in suffixes)]
    encoded_key_sql = (
        f"transform(array({url_key('x')}), key -> {percent_encoded('key')})[0]"
    )
    assert evaluate_expression(spark, encoded_key_sql, urls) == list(
        map(live_key, urls)
    )


def test_replay_matches_reference_live_crawl(spark, tables, tmp_path):
    seeds = [
        *tables["crawl_starts"][:-5],
        samples.start(template=SITE_URL + "/st%61rt?p={p}"),
    ]
    fetches = tables["fetched_pages"] + make_redirect_fetches()
    base_dir = append_input_tables(
        spark, tmp_path, crawl_starts=seeds, fetched_pages=fetches
    )
    expected = reference_live_crawl(seeds, fetches)
    hops_by_path = {
        row["fight_link"].removeprefix(SITE_URL): row["hops"] for row in expected
    }
    expected_hops = {"/fight/1": 20, "/fight/2": 0, "/fight/3": 2, "/fight/zoë%20b": 0}
    assert expected_hops.items() < hops_by_path.items()
    assert_rows_equal(jobs.run_replay_crawl(spark, base_dir, base_dir), expected)
    rejects = spark.read.parquet(f"{base_dir}/rejects").filter(
        f"url_key LIKE '{SITE_URL}%'"
    )
    assert_rows_equal(
        rejects["url_key", "reason"],
        [(SITE_URL + path, "redirect: too_many") for path in ("/loop", "/go/3")]
        + [(f"{SITE_URL}/to/none", "redirect: unfetched")],
    )


def test_replay_with_options_disabled_matches_reference_harvest(spark, tmp_path):
    seeds = [samples.start(), samples.start(2, template=f"{SITE_URL}/list")]
    fetches = samples.make_edge_case_fetches() + make_redirect_fetches()
    base_dir = append_input_tables(
        spark, tmp_path, crawl_starts=seeds, fetched_pages=fetches
    )
    options = ["--no-encode-keys", "--no-follow-redirects", "--no-all-date-forms"]
    cli.main(["replay-crawl", base_dir, base_dir, *options])
    fights = plain.ReferenceCrawler(seeds, fetches, layout.CLEANER_VALUES).fights
    actual = read_csv(spark, f"{base_dir}/wrangled_fight_details")
    assert_rows_equal(
        actual["fight_link", "hops"], [(row["fight_link"], "0") for row in fights]
    )

"""Compare multi-source jobs with single-machine reference implementations."""

from collections import Counter, defaultdict

from ringside.plans import layout
from ringside.plans.wrangle import REQUIRED_COLUMNS
from ringside.queries import cleaning, harvest, links
from ringside.schemas import CLEAN_FIGHT_COLUMNS
from tests import plain
from tests.helpers import assert_rows_equal, run_duckdb_query


def reference_published_fights(rows) -> list[dict]:
    cleaned = plain.clean_and_deduplicate(
        {name: v and v.strip() for name, v in row.items()} for row in rows
    )
    version_counts = Counter(row["fight_link"] for row in cleaned)
    return [
        row
        for row in cleaned
        if row["fight_link"] and version_counts[row["fight_link"]] == 1
    ]


def test_consolidate_fights_matches_reference(spark, data_dir, tables, duck):
    crawler = plain.ReferenceCrawler(
        tables["crawl_starts"], tables["fetched_pages"], layout.CLEANER_VALUES
    )
    parsed_files = [
        plain.parse_csv_records(file["content"], REQUIRED_COLUMNS)
        for file in tables["csv_files"]
    ]
    sources = {
        "pages": plain.clean_and_deduplicate(crawler.fights),
        "archive": run_duckdb_query(duck, "updated_fights"),
        "files": reference_published_fights(
            record for records in parsed_files for record in records
        ),
        "backfill": reference_published_fights(tables["backfill_fights"]),
    }
    fights_by_link = {}
    fights_by_bout = defaultdict(list)
    for source, rows in sources.items():
        for row in sorted(rows, key=lambda row: row["fight_link"]):
            projected_row = {name: row[name] for name in CLEAN_FIGHT_COLUMNS} | {
                "source": source
            }
            fights_by_link.setdefault(row["fight_link"], projected_row)
    for link, row in fights_by_link.items():
        bout_key = frozenset(row[name] for name in ("date", "name_1", "name_2"))
        fights_by_bout[link if None in bout_key else bout_key].append(row)
    expected = [rows[0] | {"n_links": len(rows)} for rows in fights_by_bout.values()]
    assert_rows_equal(cleaning.consolidate_fights(spark, data_dir), expected)


def test_harvest_fighters_matches_reference(spark, data_dir, tables):
    pages = plain.current_pages(tables["fetched_pages"])
    name_counts = defaultdict(Counter)
    fight_keys = defaultdict(set)
    for key, fetch in plain.current_pages(tables["fetched_pages"], "fight").items():
        page, selector = (
            plain.parse_page(fetch["html"]),
            "div.b-fight-details__person h3 > a",
        )
        anchors = [node for node in page.select(selector) if "href" in node.attributes]
        for anchor, (_, url) in zip(anchors, page.links(selector, fetch["url"])):
            name = "".join(
                text for parent, text in page.text_nodes if parent is anchor
            ).strip()
            name_counts[plain.url_key(url)].update([name] if name else [])
            fight_keys[plain.url_key(url)].add(key)

    def count_listed_and_missing(key: str) -> tuple:
        if key not in pages:
            return None, None
        fight_links = plain.parse_page(pages[key]["html"]).links(
            "a.b-flag", pages[key]["url"]
        )
        listed_keys = {plain.url_key(url) for _, url in fight_links} - {None}
        return len(listed_keys), len(listed_keys - fight_keys[key])

    canonical_names = {
        key: max(sorted(counts), key=counts.get, default=None)
        for key, counts in name_counts.items()
    }
    expected = [
        (
            key,
            canonical_names[key],
            len(fight_keys[key]),
            *count_listed_and_missing(key),
        )
        for key in fight_keys
        if key
    ]
    assert_rows_equal(harvest.harvest_fighters(spark, data_dir), expected)


def test_plan_next_crawl_matches_reference(spark, data_dir, tables, duck):
    crawler = plain.ReferenceCrawler(tables["crawl_starts"], tables["fetched_pages"])
    latest_fetches = plain.latest_fetches(tables["fetched_pages"])
    retryable_statuses = (None, 408, 429, 500, 502, 503, 504, 522, 524)
    unfetched_redirects = (
        links.resolve_redirects(spark, data_dir)
        .filter("outcome = 'unfetched'")
        .collect()
    )
    keys_by_reason = {
        "seed": set(plain.seed_keys(tables["crawl_starts"])),
        "retry": {
            key
            for key, fetch in latest_fetches.items()
            if fetch["status"] in retryable_statuses
        },
        "incomplete": {key for key, *_ in crawler.rejects},
        "missing": crawler.seen - latest_fetches.keys(),
        "redirect": {row.final_key for row in unfetched_redirects},
        "new": {row["url_key"] for row in run_duckdb_query(duck, "unseen_links")},
    }
    link_counts = Counter(
        {
            r["url_key"]: r["n_links"]
            for r in run_duckdb_query(duck, "deduplicated_links")
        }
    )
    queued, queue_lengths = {}, Counter()
    for reason, keys in keys_by_reason.items():
        for key in sorted(
            keys - {None, *queued}, key=lambda key: (-link_counts[key], key)
        ):
            queue_lengths[host := key.split("/")[2]] += 1
            queued[key] = (key, host, reason, link_counts[key], queue_lengths[host])
    assert_rows_equal(links.plan_next_crawl(spark, data_dir), queued.values())

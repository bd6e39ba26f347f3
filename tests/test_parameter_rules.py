import random

import duckdb
import pyarrow.parquet as pq

from ringside import cli
from ringside.queries.discovery import url_parameter_rules
from tests.helpers import assert_rows_equal, run_duckdb_query, append_input_tables
from tests.samples import SITE_URL, make_fetch, make_link


def test_parameter_rules_match_reference_sql_on_edge_case_urls(
    spark, tmp_path, as_if_large
):
    rng, fetches = random.Random(0), []
    param_pool = [
        "id=1",
        "id=2",
        "ID=1",
        "s=a",
        "s=b",
        "s",
        "s=a=b",
        "=x",
        "%73=a",
        "utm=1?",
        "",
    ]
    for n in range(900):
        params = rng.choices(param_pool, k=rng.randrange(4))
        path = rng.choice(["", "/a", "/b"])
        origin = rng.choice(
            [SITE_URL, f"{SITE_URL}:80", SITE_URL.replace("http", "HTTPS")]
        )
        html = f"{path} {sorted({param for param in params if param.startswith('id')})}"
        fetches.append(
            make_fetch(n, "", html, n % 5, url=f"{origin}{path}?{'&'.join(params)}")
        )
    fetches += [
        make_fetch(1000 + n, f"/a?bust{n}", "/a []" + " " * (n % 2)) for n in range(400)
    ]
    input_dir = append_input_tables(
        spark, tmp_path, fetched_pages=fetches + fetches[:50]
    )
    with duckdb.connect() as duck:
        duck.register(
            "fetched_pages", pq.read_table(f"{input_dir}/fetched_pages.parquet")
        )
        expected = run_duckdb_query(duck, "parameter_rules")
    rules = {(row["parameter"], row["droppable"]) for row in expected}
    assert {("s", True), ("id", False), ("bust0", True), ("bust1", False)} < rules
    assert_rows_equal(url_parameter_rules(spark, input_dir), expected)


def test_learned_rules_deduplicate_fetch_list(spark, tmp_path):
    pages = {"/a?id=1": "one", "/a?id=1&s=x": "one", "/a?id=2&s=x": "two"}
    hrefs = [
        "/a?id=2",
        "/a?s=z&id=3",
        "/a?id=3&s=y",
        "/a?id=4",
        "//b.example/?s=1",
        "//b.example/",
    ]
    work_dir = append_input_tables(
        spark,
        tmp_path,
        fetched_pages=[make_fetch(n, *page) for n, page in enumerate(pages.items())],
        found_links=[make_link(n, href, hours=n) for n, href in enumerate(hrefs)],
    )
    cli.main(["parameter-rules", work_dir, work_dir])
    counterexamples_df = spark.read.parquet(f"{work_dir}/counterexamples")
    assert_rows_equal(
        counterexamples_df, [("ring.example", "id", f"{SITE_URL}/a?s=x", 2)]
    )
    cli.main(["short-fetch-list", work_dir, work_dir, work_dir])
    assert_rows_equal(
        spark.read.parquet(f"{work_dir}/fetch_list").select("url_key", "n_links"),
        [(f"{SITE_URL}/a?id=3&s=z", 2), (f"{SITE_URL}/a?id=4", 1)]
        + [("http://b.example/?s=1", 1), ("http://b.example/", 1)],
    )

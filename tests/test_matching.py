import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from ringside.functions.text import MISSING_TOKENS
from ringside.operators import linkage
from ringside.operators.linkage import LinkageConfig, link_records
from ringside.plans.discovery import (
    run_match_columns,
    run_match_scrapes,
    run_wrangle_matched_files,
)
from ringside.schemas import RAW_FIGHT_COLUMNS
from tests import plain
from tests.helpers import assert_rows_equal, run_duckdb_query, append_input_tables
from tests.samples import make_csv_text

_OTHER_SIDE = {"_1": "_2", "_2": "_1"}


@pytest.fixture
def given(data_root, tmp_path):
    """Return a reader for the sf0.01 tables and symlink ``raw_fights`` into ``tmp_path``."""
    (tmp_path / "raw_fights.parquet").symlink_to(
        data_root / "sf0.01/raw_fights.parquet"
    )
    return lambda name: pq.read_table(data_root / f"sf0.01/{name}.parquet").to_pylist()


def compute_match_metrics(
    duck, updates: list[dict], matches: dict
) -> tuple[float, float, float]:
    """Return precision, overall recall, and recall on rows with a wrong or missing date or name."""
    published = {
        row["fight_link"]: row for row in run_duckdb_query(duck, "published_fights")
    }
    bout_links = {
        row["fight_link"]: row["bout_link"]
        for row in run_duckdb_query(duck, "duplicate_bouts")
    }
    precision_hits, recall_hits, hard_case_hits = [], [], []
    for update in {row["update_id"]: row for row in updates}.values():
        row = plain.clean_fight(
            {c: update[c] and update[c].strip() for c in RAW_FIGHT_COLUMNS}
        )
        true_link, matched_link = matches[update["update_id"]]
        assert true_link == (
            row["fight_link"] if row["fight_link"] in published else None
        )
        is_correct = bout_links.get(true_link, true_link) == bout_links.get(
            matched_link, matched_link
        )
        precision_hits += [is_correct] * bool(matched_link)
        recall_hits += [is_correct] * bool(true_link)
        key_columns = ("date", "name_1", "name_2") if true_link else ()
        hard_case_hits += [is_correct] * any(
            row[c] is None or row[c] != published[true_link][c] for c in key_columns
        )
    return tuple(
        sum(hits) / len(hits) for hits in (precision_hits, recall_hits, hard_case_hits)
    )


def compute_prediction_accuracy(files: list[dict], predictions: dict) -> float:
    def get_column_group(name: str | None) -> str:
        return re.sub(r"^(sig|total)_.*", "strikes", name or "").rstrip("_12")

    hits = [
        get_column_group(name) == get_column_group(predictions[file["file_id"], name])
        for file in files
        for records in [plain.parse_csv_records(file["content"])]
        for name in RAW_FIGHT_COLUMNS
        if any(record.get(name, "") not in MISSING_TOKENS for record in records)
    ]
    return sum(hits) / len(hits)


def test_scrapes_match_bouts_regardless_of_link_and_fighter_order(
    spark, given, tmp_path
):
    updates = given("fight_updates")
    # Deliberately corrupt some dates and names to produce many hard cases.
    corruptions = [
        {"date": "May 5, 1999"},
        {"date": None, "name_1": "Someone Else"},
        {"name_2": None},
    ]
    updates = [
        row | [*corruptions, {}, {}, {}][row["update_id"] % 6] for row in updates
    ]
    swapped_updates = [
        {
            name[:-2] + _OTHER_SIDE.get(name[-2:], name[-2:]): value
            for name, value in row.items()
        }
        | {"update_id": -1 - row["update_id"], "fight_link": "hidden"}
        for row in updates
    ]
    work_dir = append_input_tables(
        spark, tmp_path, fight_updates=updates + swapped_updates
    )
    rows = run_match_scrapes(spark, work_dir, work_dir).collect()
    matches = {row.update_id: (row.own_link, row.matched_link) for row in rows}
    assert len(matches) == len(rows) and all(
        matches[n][1] == matches[-1 - n][1] for n in matches
    )
    with duckdb.connect() as duck:
        duck.execute(f"CREATE VIEW raw_fights AS FROM '{work_dir}/raw_fights.parquet'")
        duck.register(
            "fight_updates", pq.read_table(f"{work_dir}/fight_updates.parquet")
        )
        assert min(compute_match_metrics(duck, updates, matches)) >= 0.98
    weights = dict(
        spark.read.parquet(f"{work_dir}/match_weights")[
            "field", "agreement_bits"
        ].collect()
    )
    assert (
        weights["name"] > weights["referee"] > weights["round"] > 0
        and "fight_link" not in weights
    )


def test_link_records_refines_oversized_blocks_and_estimates_error_rates(
    spark, monkeypatch
):
    rng = random.Random(0)
    columns = ["town", "a", "b", "c", "d", "e"]
    reference_records = [[n, 0, *rng.choices(range(60), k=5)] for n in range(1500)]
    records = [
        [n, *row[1:-1], -1 if n % 4 == 0 else row[-1]]
        for n, row in enumerate(reference_records[:600])
    ]
    records += [[n, 0, *rng.choices(range(60), k=5)] for n in range(600, 1000)]
    schema = ", ".join(f"{name} long" for name in ["id", *columns])
    comparison_dfs, original_fit = [], linkage._fit
    monkeypatch.setattr(
        linkage,
        "_fit",
        lambda *args: comparison_dfs.append(args[0]) or original_fit(*args),
    )

    config = LinkageConfig(
        {name: [name] for name in columns}, blocks=[["town"]], block_size=50
    )
    input_dfs = (
        spark.createDataFrame(rows + rows[:5], schema)
        for rows in (records, reference_records)
    )
    weights_df, matches_df = link_records(*input_dfs, config)
    matches = dict(matches_df.select("id", "match").collect())
    assert sum(matches.get(n) == n for n in range(600)) >= 0.98 * max(600, len(matches))
    assert comparison_dfs[0].count() < 50 * len(records)
    weights = {row.field: row for row in weights_df.collect()}
    assert weights["e"].m == pytest.approx(0.75, abs=0.02) and weights["d"].m > 0.98
    assert weights["d"].u == pytest.approx(1 / 60, rel=0.05)


def test_link_records_handles_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id", "'x' AS name")
    assert_rows_equal(
        link_records(
            empty_df, empty_df, LinkageConfig({"name": ["name"]}, [["name"]])
        ).matches,
        [],
    )


def test_renamed_columns_are_matched_by_value(spark, given, tmp_path):
    fights = [
        row | {"gate": "12.5", "blank": "N/A"} for row in given("fight_updates")[:40]
    ]

    def make_csv_file(file_id: int, **columns: str) -> dict:
        records = [
            {name: row[column] for name, column in columns.items()} for row in fights
        ]
        return {
            "file_id": file_id,
            "file_path": "x.csv",
            "content": make_csv_text(columns, *records),
        }

    aliases = {
        "when": "date",
        "again": "date",
        "how": "method",
        "hits": "sig_str_1",
        "x": "gate",
    }
    aliases |= {
        "who": "name_1",
        "name_2": "name_2",
        "empty": "blank",
        "location": "time_format",
    }
    files = given("csv_files")
    extra_files = [
        make_csv_file(-1, **aliases),
        make_csv_file(-2, **dict(reversed(aliases.items()))),
    ]
    work_dir = append_input_tables(
        spark,
        tmp_path,
        csv_files=[*files, *extra_files, make_csv_file(-3, a="date", A="date")],
    )
    rows = run_match_columns(spark, work_dir, work_dir).collect()

    headers = {
        f["file_id"]: plain.column_names(plain.parse_csv(f["content"])[0])
        for f in files
    }
    valid_headers = {
        file_id: names
        for file_id, names in headers.items()
        if len(set(names)) == len(names)
    }
    expected_fields = [
        (file_id, *field)
        for file_id, names in valid_headers.items()
        for field in enumerate(names)
    ]
    assert sorted(row[:3] for row in rows if row.file_id not in (-1, -2)) == sorted(
        expected_fields
    )
    predictions = {(row.file_id, row.column_name): row.guessed_column for row in rows}
    assert compute_prediction_accuracy(files, predictions) > 0.95
    for column in ("matched_column", "guessed_column"):
        assert (
            max(
                Counter(
                    (row.file_id, row[column]) for row in rows if row[column]
                ).values()
            )
            == 1
        )

    outcomes = {(row.column_name, row.matched_column, row.ambiguous) for row in rows}
    assert {
        outcome for outcome in outcomes if outcome[0] not in (outcome[1], "hits")
    } == {
        *(("time__format", "time_format", False), ("sig-str_1", "sig_str_1", False)),
        *(("again", "date", False), ("how", "method", False), ("who", "name_1", True)),
        *((name, None, False) for name in ("when", "x", "empty", "gate,_thousands")),
    }
    ambiguous_df = spark.read.parquet(f"{work_dir}/ambiguous_columns")[
        "column_name", "candidates"
    ]
    hits_row, who_row = sorted(ambiguous_df.distinct().collect())
    assert {"sig_str_1", "sig_str_2"} < set(hits_row.candidates)
    assert who_row.candidates == ["name_1", "referee"]


def test_wrangle_maps_renamed_columns_and_skips_ambiguous_matches(
    spark, given, tmp_path
):
    fights = given("raw_fights")[:40]
    header, records = make_csv_text(RAW_FIGHT_COLUMNS, *fights).split("\n", 1)
    header = header.replace("date", '"when, ""local"""')
    header = header.replace("sig_str_1", "hits").replace("sig_str_2", "hits_taken")
    file = {"file_id": 1, "file_path": "x.csv", "content": f"{header}\n{records}"}
    work_dir = append_input_tables(spark, tmp_path, csv_files=[file])
    expected = plain.clean_and_deduplicate(
        row | {"sig_str_1": None, "sig_str_2": None} for row in fights
    )
    assert_rows_equal(run_wrangle_matched_files(spark, work_dir, work_dir), expected)

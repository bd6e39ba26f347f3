import csv
import random
import re
from itertools import product

import pytest

from ringside.functions.text import MISSING_TOKENS
from ringside.operators.columns import ColumnError, derive, aggregate_by
from ringside.plans import jobs
from ringside.plans.wrangle import REQUIRED_COLUMNS, unpivot_extra_columns
from ringside.queries import cleaning
from ringside.schemas import CLEAN_FIGHT_COLUMNS, RAW_FIGHT_COLUMNS
from ringside.sources import csv_files, csv_records
from ringside.sources.csv_tables import save_csv
from tests import plain, samples
from tests.helpers import assert_rows_equal

# These values and the malformed file below are synthetic test data.
EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    "a,b",
    '"',
    '\\"',
    "\\",
    "a\nb",
    "\r\n",
    "\r",
    "#x",
    "5:00",
    "N/A",
    "🥊",
)


@pytest.fixture
def raw_folder(tmp_path):
    for index, content in enumerate(samples.make_edge_case_csv_files()):
        (tmp_path / f"raw/run {index}").mkdir(parents=True)
        (tmp_path / f"raw/run {index}/fights.csv").write_bytes(content.encode())
    return str(tmp_path / "raw")


@pytest.mark.parametrize("names", ["a", "ab"])
def test_csv_round_trip_preserves_values(spark, tmp_path, names):
    rows = list(product([*EDGE_CASE_VALUES, *names], repeat=len(names)))
    df = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names))
    save_csv(df, str(tmp_path))
    assert_rows_equal(
        save_csv(df, str(tmp_path)), [[value or None for value in row] for row in rows]
    )

    stdlib_rows = []
    for part_file in tmp_path.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(names)
        stdlib_rows += records
    assert sorted(stdlib_rows) == sorted([value or "" for value in row] for row in rows)


def test_normalizes_column_names(spark, data_dir, tables):
    expected = []
    for file in tables["csv_files"]:
        header, _ = plain.parse_csv(file["content"])
        names = plain.column_names(header)
        for position, (raw_name, name) in enumerate(zip(header, names)):
            expected.append(
                (file["file_id"], position, raw_name, name, names.count(name) > 1)
            )
    assert_rows_equal(cleaning.normalize_column_names(spark, data_dir), expected)


def test_infers_column_types_per_file(spark, data_dir, tables):
    def infer_type(values):
        if values and all(
            re.fullmatch(r"[+-]?[0-9]+", v) and abs(int(v)) < 2**63 for v in values
        ):
            return "long"
        number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return (
            "double"
            if values and all(re.fullmatch(number_pattern, v) for v in values)
            else "string"
        )

    expected = []
    for file in tables["csv_files"]:
        names = plain.column_names(plain.parse_csv(file["content"])[0])
        records = plain.parse_csv_records(file["content"])
        for name in names if len(set(names)) == len(names) else []:
            values = [
                r[name].strip()
                for r in records
                if r.get(name, "") not in MISSING_TOKENS
            ]
            expected.append((file["file_id"], name, infer_type(values), len(values)))
    assert_rows_equal(cleaning.infer_types(spark, data_dir), expected)


def test_columns_are_matched_by_name(spark, raw_folder, tmp_path):
    records = [
        record
        for content in samples.make_edge_case_csv_files()
        for record in plain.parse_csv_records(content)
    ]
    expected = [
        {name: row.get(name) or None for name in RAW_FIGHT_COLUMNS} for row in records
    ]
    assert_rows_equal(
        jobs.run_read_files(spark, raw_folder, str(tmp_path)).drop("file_path"),
        expected,
    )


def from_folder(spark, folder):
    return csv_records.read_folder(spark, str(folder)).drop("file_path")


def from_table(spark, folder):
    rows = [(1, (folder / "large.CSV").read_bytes().decode())]
    files_df = spark.createDataFrame(rows, "file_id long, content string")
    return csv_records.read_contents(files_df).drop("file_id")


@pytest.mark.parametrize(
    ("read", "chars"), [(from_folder, 1), (from_folder, 50), (from_table, 3)]
)
def test_large_files_are_split_on_record_boundaries(
    spark, tmp_path, monkeypatch, read, chars
):
    choice = random.Random(2).choice
    fields = ('"a\n\nb"', '"\n"', '""""', '"x,""\r\n"",y"', "5'11\"", "plain", "")
    records = "".join(f"{n},{choice(fields)},{choice(fields)}\r\n" for n in range(300))
    content = f'\N{BOM}\n\nround,"\nTime",details\n{records}301,"never\nclosed'
    (tmp_path / "large.CSV").write_bytes(content.encode())
    monkeypatch.setattr(csv_records, "PIECE_CHARS", chars)

    chunks_df = read(spark, tmp_path)
    assert chunks_df.count() > 50
    parsed_df = csv_files.parse_files(chunks_df, ["round", "time", "details"])
    expected = [
        [text or None for text in row.values()]
        for row in plain.parse_csv_records(content)
    ]
    assert len(expected) == 300
    assert_rows_equal(csv_files.valid_records(parsed_df), expected)
    reasons, _, texts = zip(*sorted(csv_files.set_aside(parsed_df).collect()))
    assert set(reasons) == {"unclosed quote"} and "".join(texts) == '301,"never\nclosed'


@pytest.mark.parametrize("n_records", [0, 10_000])
def test_parsed_values_are_independent_of_file_size(spark, tmp_path, n_records):
    records = f"1,{'x' * 1000}\n" * n_records
    (tmp_path / "a.csv").write_bytes(f"a,b\n{records}2,end\r".encode())
    valid_df = csv_files.valid_records(
        csv_files.parse_files(from_folder(spark, tmp_path), "ab")
    )
    assert_rows_equal(valid_df.filter("a = 2"), [("2", "end\r")])
    assert valid_df.count() == n_records + 1


@pytest.mark.parametrize("split_bytes", ["40k", "128m"])
def test_record_with_unclosed_quote_is_rejected_without_truncation(
    spark, tmp_path, monkeypatch, settings, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    settings("spark.sql.files.openCostInBytes", split_bytes)
    monkeypatch.setattr(csv_records, "PIECE_CHARS", 14_000)
    lines = "inside,quotes\n" * 20_000
    (tmp_path / "a.csv").write_text(f'a,b\n1,"{lines}"\n2,sound\n3,"{lines}')
    parsed_df = csv_files.parse_files(from_folder(spark, tmp_path), "ab")
    assert_rows_equal(
        csv_files.valid_records(parsed_df), [("1", lines), ("2", "sound")]
    )
    reasons, parts, texts = zip(*sorted(csv_files.set_aside(parsed_df).collect()))
    assert set(reasons) == {"unclosed quote"} and parts == tuple(range(len(parts)))
    assert "".join(texts) == f'3,"{lines}' and max(map(len, texts)) <= 14_000


def test_records_are_independent_of_input_splits(spark, tmp_path, settings):
    choices = random.Random(3).choices
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "\r", "é", "text" * 200]
    contents = ["\N{BOM}" * (n % 2) + "".join(choices(tokens, k=n)) for n in range(60)]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    settings("spark.sql.files.maxPartitionBytes", "1000")
    settings("spark.sql.files.maxPartitionNum", "3")

    def aggregate_by_file(df):
        unclosed_expr = "sort_array(collect_list(nvl2(fault, struct(part, records[0] AS t), NULL))).t"
        return aggregate_by(
            df,
            ["file_id", "header"],
            sound="sort_array(flatten(collect_list(records) FILTER (WHERE fault IS NULL)))",
            unclosed=f"concat_ws('', {unclosed_expr})",
        )

    chunks_df = csv_records.read_folder(spark, str(tmp_path))
    chunks_df = derive(
        chunks_df, file_id="bigint(regexp_extract(file_path, '([0-9]+).csv$'))"
    )
    files_df = spark.createDataFrame(
        enumerate(contents), "file_id long, content string"
    )
    assert_rows_equal(
        aggregate_by_file(chunks_df),
        aggregate_by_file(csv_records.read_contents(files_df)).collect(),
    )


def test_parses_very_large_record(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"a,b\n1,{'x' * (65 << 20)}\n2,end\n")
    valid_df = csv_files.valid_records(
        csv_files.parse_files(from_folder(spark, tmp_path), "ab")
    )
    assert_rows_equal(
        valid_df.selectExpr("a", "length(b)"), [("1", 65 << 20), ("2", 3)]
    )


def test_reads_from_hadoop_compatible_file_system(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("a,b\n1,2\n")
    (tmp_path / "damaged.gz").write_text("no archive")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./raw", tmp_path.as_uri()
    )
    parsed_df = csv_files.parse_files(from_folder(spark, "viewfs://lake/raw"), "ab")
    assert_rows_equal(
        parsed_df["problem", "a", "b"],
        [(None, "1", "2"), ("not a CSV file", None, None)],
    )


def test_extra_column_limit_is_opt_in(spark, tmp_path):
    extra_values = {f"x{n:04}": str(n) for n in range(1001)}
    (tmp_path / "raw").mkdir()
    text = samples.make_csv_text(
        [*RAW_FIGHT_COLUMNS, *extra_values], samples.make_fight(**extra_values)
    )
    (tmp_path / "raw/wide.csv").write_text(text)
    cleaned_df = jobs.run_wrangle_files(
        spark, f"{tmp_path}/raw", str(tmp_path), extra_columns=True
    )
    assert cleaned_df.first()[len(CLEAN_FIGHT_COLUMNS) :] == tuple(range(1001))
    with pytest.raises(ColumnError, match="over 1000 extra columns"):
        jobs.run_wrangle_files(spark, f"{tmp_path}/raw", str(tmp_path), True, 1000)


def test_extra_column_types_are_inferred_across_files(spark, tmp_path):
    def write_csv(filename, extra_columns, *records):
        text = samples.make_csv_text([*RAW_FIGHT_COLUMNS, *extra_columns], *records)
        (tmp_path / "raw" / filename).write_text(text)

    (tmp_path / "raw").mkdir()
    first_fight = samples.make_fight("a", gate=" 7", problem="cut", **{"odds.x": "2"})
    write_csv(
        "1.csv",
        ["Gate", "odds.x", "Problem"],
        first_fight,
        samples.make_fight("b", gate="N/A"),
    )
    write_csv(
        "2.csv",
        ["odds.x"],
        samples.make_fight("b"),
        samples.make_fight("c", **{"odds.x": "1.5"}),
    )
    (tmp_path / "raw/3.csv").write_text("gate,refused\nnot a number,1")
    cleaned_df = jobs.run_wrangle_files(
        spark, f"{tmp_path}/raw", str(tmp_path), extra_columns=True
    )
    assert cleaned_df.columns == [*CLEAN_FIGHT_COLUMNS, "gate", "odds.x", "problem"]
    assert_rows_equal(
        unpivot_extra_columns(cleaned_df),
        [(link, "gate", "long", n, None) for link, n in zip("abc", (7.0, 0.0, 0.0))]
        + [
            (link, "odds.x", "double", n, None)
            for link, n in zip("abc", (2.0, 0.0, 1.5))
        ]
        + [
            (link, "problem", "string", None, t)
            for link, t in zip("abc", ("cut", None, None))
        ],
    )


def test_invalid_files_and_records_are_rejected(spark, raw_folder, tmp_path):
    records = [
        r
        for text in samples.make_edge_case_csv_files()
        for r in plain.parse_csv_records(text, REQUIRED_COLUMNS)
    ]
    assert_rows_equal(
        jobs.run_wrangle_files(spark, raw_folder, str(tmp_path)),
        plain.clean_and_deduplicate(records),
    )
    rejected_df = spark.read.parquet(str(tmp_path / "set_aside"))
    run_id_expr = "regexp_extract(url_decode(file_path), 'run ([0-9]+)')"
    assert_rows_equal(
        rejected_df.selectExpr(run_id_expr, "problem", "record"),
        [
            ("3", "too many fields", "," * 29),
            ("3", "unclosed quote", '"csv/6","never closed\ncsv/7,x\n'),
            ("4", "lacking columns: " + ", ".join(REQUIRED_COLUMNS[2:]), None),
            ("5", "clashing columns: kd_1", None),
            ("6", "lacking columns: " + ", ".join(REQUIRED_COLUMNS), None),
            *((run_id, "no header", None) for run_id in ("8", "9", "10")),
        ],
    )

"""Queries for the cleaning pipeline, its individual steps and raw table profiling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace, trim

from ringside.functions import dates, numbers
from ringside.functions.text import SPACE, null_if_missing
from ringside.operators import columns, profiling, sketches, versions
from ringside.operators.columns import derive
from ringside.plans import jobs, wrangle
from ringside.schemas import COUNT_COLUMNS, SIDES, UNKNOWN, side_columns
from ringside.sources import csv_files, csv_records
from ringside.sources.csv_tables import save_csv
from ringside.sources.tables import load_table, read_table, table_path
from ringside.workspace import create_temp_dir

DECLARED_TYPES = {
    "fight_link": "string",
    "date": "timestamp_ntz",
    "location": "string",
    "method": "category",
    "round": "long",
}
FREE_TEXT_COLUMNS = (
    "location",
    "referee",
    "details",
    *side_columns("name", "stage_name"),
)


def wrangle_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw fights: fill nulls, cast values, derive totals and deduplicate."""
    source = table_path(data_dir, "raw_fights")
    return jobs.run_wrangle_fights(spark, source, create_temp_dir(spark, "wrangle"))


def wrangle_event_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw event links to processed CSV, preserving every row."""
    source = table_path(data_dir, "raw_event_links")
    return jobs.run_wrangle_event_links(
        spark, source, create_temp_dir(spark, "wrangle")
    )


def publish_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the typed fight table: one row per fight, partitioned by year."""
    return jobs.run_publish(spark, data_dir, create_temp_dir(spark, "publish"))


def upsert_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all later scrapes into the published fights in two batches."""
    return jobs.run_upsert(
        spark, data_dir, create_temp_dir(spark, "store"), [datetime(2025, 2, 1)]
    )


def consolidate_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all four fight sources into a master table with one row per bout."""
    return jobs.run_consolidate(spark, data_dir, create_temp_dir(spark, "master"))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw fights as standard CSV and read them back."""
    return save_csv(
        _load_raw_fights(spark, data_dir),
        f"{create_temp_dir(spark, 'export')}/fight_details",
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each archived CSV file's column names and flag collisions."""
    return csv_files.header_fields(_load_csv_files(spark, data_dir))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each archived CSV file."""
    cells = derive(
        csv_files.file_cells(_load_csv_files(spark, data_dir)),
        value=null_if_missing("value"),
    )
    return profiling.infer_group_types(cells, ["file_id", "column_name"], "value")


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name, type and non-null count of every column in both raw tables."""

    def profile(name: str) -> DataFrame:
        table = columns.nullify_tokens(load_table(spark, data_dir, name))
        return profiling.profile_table(table).selectExpr(f"'{name}' AS table_name", "*")

    return profile("raw_event_links").union(profile("raw_fights"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each raw fight column."""
    return sketches.approx_profile(
        columns.nullify_tokens(_load_raw_fights(spark, data_dir))
    )


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped values that cleaning silently coerces to null or 0."""
    return wrangle.coercion_losses(_load_raw_fights(spark, data_dir))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the raw fight columns inferred as numeric and fill missing values with 0."""
    raw = _load_raw_fights(spark, data_dir)
    types = profiling.numeric_types(columns.nullify_tokens(raw))
    cells = ", ".join(
        f"struct('{c}', '{dtype}', {c} AS value)" for c, dtype in types.items()
    )
    cell_type = "STRUCT<column_name STRING, data_type STRING, value STRING>"
    unpivoted = raw.selectExpr(
        "fight_link", f"inline(CAST(array({cells}) AS ARRAY<{cell_type}>))"
    )
    unpivoted = columns.coerce_numeric(unpivoted, ["value"])
    return columns.fill_numeric(derive(unpivoted, was_missing="value IS NULL"))


def apply_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast five raw fight columns to their declared types."""
    declared = columns.nullify_tokens(_scan(spark, data_dir).select(*DECLARED_TYPES))
    return columns.apply_schema(declared, DECLARED_TYPES)


def strip_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from the raw fight values."""
    return columns.strip_strings(_scan(spark, data_dir))


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace common missing-value tokens in the raw fights with null."""
    return columns.nullify_tokens(_scan(spark, data_dir))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nullify missing-value tokens in the raw fights, then fill missing referees with Unknown."""
    return columns.fill_constant(nullify_tokens(spark, data_dir), {"referee": UNKNOWN})


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw fight count columns to numbers, with null for non-numeric values."""
    counts = _scan(spark, data_dir).select("fight_link", *COUNT_COLUMNS)
    return columns.coerce_numeric(counts, COUNT_COLUMNS)


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric columns of the cleaned fights."""
    return columns.select_numeric(wrangle.clean_fights(_scan(spark, data_dir)))


def sum_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each fighter's significant head, body and leg strikes per fight."""
    cleaned = wrangle.clean_fights(_scan(spark, data_dir))
    return cleaned.select("fight_link", *side_columns("total_sig_strikes"))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw fights."""
    return versions.drop_duplicate_rows(_scan(spark, data_dir))


def map_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace, including line breaks, in the raw fights' free-text columns."""

    def collapse_whitespace(text: Column) -> Column:
        return trim(regexp_replace(text, f"{SPACE}+", " "))

    return columns.map_columns(
        _scan(spark, data_dir), collapse_whitespace, FREE_TEXT_COLUMNS
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw fight's date and detect its format."""
    raw_dates = _scan(spark, data_dir).selectExpr("fight_link", "date AS date_text")
    return derive(
        raw_dates,
        date=dates.parse_date("date_text"),
        form=dates.detect_date_format("date_text"),
    )


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both fighters' control time to seconds."""
    seconds = {
        f"{name}_seconds": numbers.duration_seconds(name)
        for name in side_columns("ctrl")
    }
    return derive(
        _scan(spark, data_dir).select("fight_link", *side_columns("ctrl")), **seconds
    )


def split_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both fighters' strike statistics into landed and attempted counts."""
    count_exprs = (
        f"{expr} AS {kind}_{part}_{side}"
        for kind in ("sig", "total")
        for side in SIDES
        for part, expr in zip(
            ("landed", "attempted"), numbers.split_landed(f"{kind}_str_{side}")
        )
    )
    return _scan(spark, data_dir).selectExpr("fight_link", *count_exprs)


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_fights")


def _load_raw_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_fights")


def _load_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.read_contents(load_table(spark, data_dir, "csv_files"))

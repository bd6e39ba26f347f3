"""Streaming queries that clean scraped fights and maintain fighter records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringside.analytics.bouts import HAS_TWO_FIGHTERS
from ringside.analytics.careers import RECORD_RESULTS
from ringside.analytics.quality import prepare_updates
from ringside.functions.sql import quote_all
from ringside.operators.columns import derive, aggregate_by
from ringside.plans.wrangle import REQUIRED_COLUMNS, clean_fights
from ringside.schemas import (
    CLEAN_FIGHT_COLUMNS,
    CLEAN_FIGHT_SCHEMA,
    RAW_FIGHT_COLUMNS,
    UPDATE_ORDER,
    side_columns,
)
from ringside.sources.change_log import ChangeLog
from ringside.sources.csv_files import parse_files
from ringside.sources.csv_records import CHUNK_SCHEMA, read_lines
from ringside.streaming.runtime import (
    append_to_table,
    start_foreach_batch,
    read_batch_file_paths,
    deduplicate_stream,
)
from ringside.streaming.versions import to_retract_stream

_PROBLEM_COLUMNS = ("file_path", "problem", "part", "record")
_RECORD_COLUMNS = ("bouts", *RECORD_RESULTS)


def start_file_ingestion(
    lines: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Assemble the output of ``stream_lines`` into records and append them to ``intake/pieces``.

    Each batch reads only its new files. A batch replayed after a restart appends its chunks twice,
    which the cleaner handles like any other duplicate file delivery.
    """
    ingestion_dir = f"{output}/intake"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        chunks = read_lines(
            batch_df,
            read_batch_file_paths(batch_df.sparkSession, ingestion_dir, batch_id),
        )
        chunks.write.parquet(f"{ingestion_dir}/pieces", mode="append")

    return start_foreach_batch(lines, ingestion_dir, process_batch, trigger_interval)


def start_file_cleaner(
    spark: SparkSession, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean, deduplicate and append the records written by ``start_file_ingestion``.

    Rejected files and malformed records go to a separate partition in the same commit. The
    deduplication state stores each row's SHA-256 digest instead of the full row.
    """
    # Use a glob because the directory may not exist yet.
    reader = spark.readStream.schema(f"file_path string, {CHUNK_SCHEMA}")
    chunks = reader.parquet(f"{output}/intake/{{pieces}}")
    rows = clean_fights(parse_files(chunks, RAW_FIGHT_COLUMNS, REQUIRED_COLUMNS))
    content_expr = f"""IF(problem IS NULL,
        to_json(struct({quote_all(CLEAN_FIGHT_COLUMNS)})),
        to_json(struct({quote_all(_PROBLEM_COLUMNS)})))"""
    rows = derive(
        rows,
        digest=f"unhex(sha2({content_expr}, 256))",
        outcome="IF(problem IS NULL, 'cleaned', 'set_aside')",
    )
    deduplicated = deduplicate_stream(rows, ["digest"]).drop("digest")
    return append_to_table(
        deduplicated, output, "processed", trigger_interval, partition_by="outcome"
    )


def read_cleaned_rows(spark: SparkSession, output: str) -> DataFrame:
    """Return the distinct cleaned rows from all files processed so far."""
    return _read_processed(spark, output, "cleaned").selectExpr(*CLEAN_FIGHT_COLUMNS)


def read_rejected_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the rejected files and malformed records found so far."""
    return _read_processed(spark, output, "set_aside").select(*_PROBLEM_COLUMNS)


def _read_processed(spark: SparkSession, output: str, outcome: str) -> DataFrame:
    problem_fields = "file_path string, problem string, part int, record string"
    schema = f"{CLEAN_FIGHT_SCHEMA}, {problem_fields}, outcome string"
    return (
        spark.read.schema(schema)
        .parquet(f"{output}/processed")
        .filter(f"outcome = '{outcome}'")
    )


def start_fighter_records(
    updates: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each fighter's record based on the latest scrape of every fight.

    For each updated fight, a batch retracts the previous version's counts and adds the current
    version's. Versions are kept in keyed state, so a batch does not read any stored table.
    """
    scrapes = prepare_updates(
        updates.select("fight_link", *UPDATE_ORDER, *side_columns("name", "win_loss"))
    )
    deltas = _record_deltas(to_retract_stream(scrapes, "fight_link", *UPDATE_ORDER))
    return start_foreach_batch(
        deltas,
        output,
        _fighter_records_log(updates.sparkSession, output).commit,
        trigger_interval,
    )


def read_fighter_records(spark: SparkSession, output: str) -> DataFrame:
    """Return each fighter's record as of the last committed batch.

    A record counts bouts, wins, losses, draws and no contests.
    """
    return _fighter_records_log(spark, output).read()


def _fighter_records_log(spark: SparkSession, output: str) -> ChangeLog:
    schema = "fighter string, " + ", ".join(
        f"{name} bigint" for name in _RECORD_COLUMNS
    )
    return ChangeLog(spark, f"{output}/records", schema, _sum_deltas, "fighter")


def _record_deltas(fights: DataFrame) -> DataFrame:
    fighter_results = fights.filter(HAS_TWO_FIGHTERS).selectExpr(
        "sign", "stack(2, name_1, win_loss_1, name_2, win_loss_2) AS (fighter, result)"
    )
    delta_exprs = {
        name: f"IF(result = '{result}', sign, 0)"
        for name, result in RECORD_RESULTS.items()
    }
    return derive(fighter_results, bouts="sign", **delta_exprs)


def _sum_deltas(counts: DataFrame) -> DataFrame:
    """Sum the deltas per fighter, dropping fighters whose totals are all zero."""
    totals = aggregate_by(
        counts, ["fighter"], **{name: f"sum({name})" for name in _RECORD_COLUMNS}
    )
    return totals.filter(" OR ".join(f"{name} != 0" for name in _RECORD_COLUMNS))

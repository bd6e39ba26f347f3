"""Readers for the input tables, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from ringside.schemas import TABLE_SCHEMAS
from ringside.sources.csv_tables import read_csv
from ringside.workspace import estimate_size_bytes, materialize

# A task takes about a quarter of a second to parse or clean this many on-disk bytes.
_MIN_BYTES_PER_TASK = 256 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table for a job with a high per-row cost; see ``repartition_small_scan``."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a ``parquet`` or ``csv`` table without a declared schema.

    A CSV file with quoted line breaks is not splittable, so it is materialized once to let
    downstream work run in parallel.
    """
    if fmt == "csv":
        return repartition_small_scan(materialize(read_csv(spark, path), "raw"))
    return repartition_small_scan(spark.read.load(path, fmt))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream that picks up new files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Use a glob so the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few input splits to use all cores. Large scans are unchanged.

    Pages and scraped text compress so well that a few megabytes can take seconds to parse.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_splits = max(
        size_bytes / spark._jsparkSession.sessionState().conf().filesOpenCostInBytes(),
        1,
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions >= 3 * num_splits else df

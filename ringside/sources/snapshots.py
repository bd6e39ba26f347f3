"""Snapshots of fetched pages, stored as JSON lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession

from ringside.schemas import TABLE_SCHEMAS

# By default, JSON truncates timestamps to milliseconds and reads malformed lines as all-null rows.
SNAPSHOT_FORMATS = {
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
    "parquet": {},
}


def write_pages(pages: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a snapshot to ``path``, which must not already exist."""
    pages.write.options(**_format_options(fmt)).save(path, fmt)


def scan_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a snapshot with the fetch log's declared schema to avoid a schema inference pass."""
    return spark.read.options(**_format_options(fmt)).load(
        path, fmt, TABLE_SCHEMAS["fetched_pages"]
    )


def _format_options(fmt: str) -> dict[str, str]:
    if fmt not in SNAPSHOT_FORMATS:
        raise ValueError(
            f"Unknown snapshot format {fmt!r}; use one of {list(SNAPSHOT_FORMATS)}"
        )
    return SNAPSHOT_FORMATS[fmt]

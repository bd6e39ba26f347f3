"""Tables stored as directories of standard CSV files that all have the same header.

Spark's defaults escape quotes with backslashes, trim values and split records at quoted line
breaks. With the options here, every value round-trips through pandas and other RFC 4180 readers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringside.functions.sql import quote


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Nulls and empty strings both become empty fields."""
    empty_field = ""
    if len(df.columns) == 1:
        # Quote a single empty field. Otherwise it would be a blank line, which readers skip.
        column = quote(df.columns[0])
        df = df.selectExpr(f"coalesce(string({column}), '') AS {column}")
        empty_field = '""'
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue=empty_field,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV table. Empty fields are null, and without a schema all columns are strings.

    The read fails if a header does not match the schema. ``line_end`` is auto-detected if omitted.
    If no value contains a line break, ``multi_line=False`` lets Spark split large files.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        lineSep=line_end,
        multiLine=multi_line,
    )


def save_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, line_end="\n")

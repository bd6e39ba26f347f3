"""Row-level column cleaning transformations. None of them requires a shuffle."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, NumericType, StringType

from ringside.functions.dates import DATE_FORMATS, parse_date
from ringside.functions.numbers import to_double, to_long
from ringside.functions.sql import quote
from ringside.functions.text import MISSING_TOKENS, null_if_missing, strip


class ColumnError(ValueError):
    """Raised when a DataFrame's columns fail validation. ``names`` lists the offending columns."""

    def __init__(self, problem: str, names: Sequence[str]):
        super().__init__(f"{problem}: {', '.join(names)}")
        self.names = list(names)


def derive(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, like ``withColumns``, using SQL expressions over the input columns."""
    projections = {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    if projections.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *projections.values())
    return df.selectExpr(
        *({name: quote(name) for name in df.columns} | projections).values()
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by the keys and compute the named SQL aggregates."""
    columns = [expr(f"{sql} AS {quote(name)}") for name, sql in aggregates.items()]
    return df.groupBy(*keys).agg(*columns)


def columns_of_type(df: DataFrame, type_class: type[DataType]) -> list[str]:
    """Return the names of the columns whose data type is an instance of ``type_class``."""
    return [
        column.name for column in df.schema if isinstance(column.dataType, type_class)
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``ColumnError`` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ColumnError("The table lacks needed columns", missing)
    return df


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores. Raise on duplicates."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ColumnError("Column names clash once they are cleaned", duplicates)
    return df if names == df.columns else df.toDF(*names)


def map_columns(
    df: DataFrame,
    func: Callable[[Column], Column],
    columns: str | Sequence[str] | None = None,
) -> DataFrame:
    """Apply a Column function or a vectorized UDF to the given columns (all by default)."""
    if columns is None:
        columns = df.columns
    elif isinstance(columns, str):
        columns = [columns]
    return df.withColumns({name: func(df[quote(name)]) for name in columns})


def strip_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace in every string column."""
    return derive(
        df, **{name: strip(quote(name)) for name in columns_of_type(df, StringType)}
    )


def nullify_tokens(
    df: DataFrame, tokens: Collection[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace string values that exactly match one of the tokens with null."""
    names = columns_of_type(df, StringType)
    return derive(df, **{name: null_if_missing(quote(name), tokens) for name in names})


def fill_constant(
    df: DataFrame, values: Mapping[str, str | int | float | bool]
) -> DataFrame:
    """Fill nulls in each named column with the given constant."""
    return require_columns(df, values).fillna(
        {quote(name): v for name, v in values.items()}
    )


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the numeric columns."""
    return df.selectExpr(*map(quote, columns_of_type(df, NumericType)))


def fill_numeric(df: DataFrame, value: float = 0) -> DataFrame:
    """Fill null and NaN in every numeric column."""
    return df.fillna(value)


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], data_type: str = "double"
) -> DataFrame:
    """Cast the columns to ``double`` or ``long``. Invalid values become null."""
    return apply_schema(df, dict.fromkeys(columns, data_type))


def apply_schema(
    df: DataFrame,
    types: Mapping[str, str],
    date_formats: Mapping[str, str] = DATE_FORMATS,
) -> DataFrame:
    """Cast columns to their declared types. Invalid values become null and are never rounded.

    Supported types are ``string``, ``category`` (kept as a string, which Parquet dictionary-encodes),
    ``long``, ``double``, ``date`` and ``timestamp_ntz`` (a date at midnight).
    """
    parsers: dict[str, Callable[[str], str]] = {
        "string": str,
        "long": to_long,
        "double": to_double,
        "date": lambda text: parse_date(text, date_formats),
        "timestamp_ntz": lambda text: parse_date(text, date_formats),
    }
    string_columns = columns_of_type(require_columns(df, types), StringType)
    cast_exprs = {}
    for name, declared_type in types.items():
        data_type = "string" if declared_type == "category" else declared_type
        if data_type not in parsers:
            raise ValueError(f"Unknown type {declared_type!r} for column {name}")
        value = quote(name)
        if name in string_columns:
            value = parsers[data_type](value)
        elif data_type == "long":
            value = f"IF({value} = try_cast({value} AS long), {value}, NULL)"
        cast_exprs[name] = f"try_cast({value} AS {data_type})"
    return derive(df, **cast_exprs)

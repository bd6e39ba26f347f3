"""Single-pass data profiling: counts and type inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from ringside.functions.numbers import INFERRED_TYPES, type_rank
from ringside.functions.sql import literal, literals, quote
from ringside.operators.columns import apply_schema, columns_of_type, aggregate_by


def _widest_type(value_expr: str) -> str:
    return (
        f"array({literals(INFERRED_TYPES)})[coalesce(max({type_rank(value_expr)}), 2)]"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Profile each column as ``position``, ``column_name``, ``data_type``, ``non_null``, ``n_rows``.

    A string column is reported as ``long`` or ``double`` if it has non-null values and all of them
    parse as that type.
    """

    def data_type_expr(column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            return _widest_type(quote(column.name))
        return literal(column.dataType.typeName())

    row_exprs = (f"""struct(
            {position} AS position,
            {literal(column.name)} AS column_name,
            {data_type_expr(column)} AS data_type,
            count({quote(column.name)}) AS non_null,
            count(*) AS n_rows)""" for position, column in enumerate(df.schema))
    return df.selectExpr(f"inline(array({', '.join(row_exprs)}))")


def numeric_types(df: DataFrame) -> dict[str, str]:
    """Map each string column that contains only numbers to ``long`` or ``double``."""
    string_cols = columns_of_type(df, StringType)
    if not string_cols:
        return {}
    types = df.selectExpr(*(_widest_type(quote(name)) for name in string_cols)).first()
    return {
        name: data_type
        for name, data_type in zip(string_cols, types)
        if data_type != "string"
    }


def infer_types(df: DataFrame) -> DataFrame:
    """Cast string columns that contain only numbers. Times and dates remain strings."""
    return apply_schema(df, numeric_types(df))


def infer_group_types(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the inferred ``data_type`` and non-null count (``n_values``) per group of strings."""
    value_expr = quote(value_col)
    return aggregate_by(
        df, keys, data_type=_widest_type(value_expr), n_values=f"count({value_expr})"
    )

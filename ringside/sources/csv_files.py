"""Parse CSV files that each have their own header.

Spark's CSV reader applies one header to all files by position and cannot detect unclosed quotes.
This module splits the chunks from ``csv_records`` into fields and matches each file's columns by
name, using built-in Spark functions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import (
    regexp_group,
    literal,
    literals,
    pushdown_barrier,
    quote,
)
from ringside.functions.text import column_name
from ringside.operators.columns import derive
from ringside.sources.csv_records import FIELD, QUOTED_TEXT

_CHUNK_COLUMNS = ("header", "records", "fault", "part")


def header_fields(chunks: DataFrame) -> DataFrame:
    """Return ``position``, ``raw_name``, ``column_name`` and ``clashes`` for each header field."""
    fields = _parse_header(chunks.drop(*_CHUNK_COLUMNS[1:]).distinct()).selectExpr(
        *_file_id_columns(chunks),
        "_names",
        "_clashing",
        "posexplode(_header) AS (position, raw_name)",
    )
    return derive(
        fields,
        column_name="_names[position]",
        clashes="array_contains(_clashing, column_name)",
    ).drop("_names", "_clashing")


def accepted_column_names(
    chunks: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``column_name`` from the headers that pass validation."""
    headers = _parse_header(
        chunks.select("header").distinct(), required_columns
    ).filter("_refusal IS NULL")
    return headers.selectExpr("explode(_names) AS column_name").distinct()


def parse_files(
    chunks: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record or rejected file, with the given string columns matched by name.

    Missing columns, missing fields and empty fields are null. ``problem`` is null for a valid
    record. Otherwise it explains why the ``record`` is malformed or the whole file was rejected: it
    is not a CSV file, has no header, has duplicate column names, or lacks one of
    ``required_columns``. Text after an unclosed quote may span several rows, ordered by ``part``.
    Pass ``columns`` as a mapping to rename them in the result.
    """
    aliases = map(quote, columns.values() if isinstance(columns, Mapping) else columns)
    indices_sql = f"transform(array({literals(columns)}), name -> int(array_position(_names, name)) - 1)"
    records = _explode_records(
        derive(_parse_header(chunks, required_columns), _places=indices_sql)
    )
    return records.selectExpr(
        *_file_id_columns(chunks),
        "problem",
        "nvl2(record, part, 0) AS part",
        "nvl2(problem, record, NULL) AS record",
        *(
            f"nullif(get(_fields, _places[{i}]), '') AS {alias}"
            for i, alias in enumerate(aliases)
        ),
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of ``parse_files``."""
    return parsed.filter("problem IS NULL").drop("problem", "part", "record")


def set_aside(parsed: DataFrame) -> DataFrame:
    """Return distinct rejected files and malformed records from the output of ``parse_files``."""
    report_columns = parsed.columns[: parsed.columns.index("record") + 1]
    return parsed.filter("problem IS NOT NULL").select(report_columns).distinct()


def file_cells(chunks: DataFrame) -> DataFrame:
    """Unpivot each valid record into one ``column_name`` and ``value`` row per header field.

    Each column of an accepted file also gets a null cell, so it appears even without any records.
    """
    padded = derive(_parse_header(chunks), records="array_append(records, NULL)")
    return (
        _explode_records(padded)
        .filter("problem IS NULL")
        .selectExpr(
            *_file_id_columns(chunks),
            "inline(arrays_zip(_names, coalesce(_fields, array()))) AS (column_name, value)",
        )
    )


def _file_id_columns(chunks: DataFrame) -> list[str]:
    return [quote(name) for name in chunks.columns if name not in _CHUNK_COLUMNS]


def _parse_header(chunks: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Parse the header into normalized column names and validate them."""
    parsed = derive(chunks, _header=_fields("header"))
    normalized = derive(
        parsed, _names=f"transform(_header, name -> {column_name('name')})"
    )
    checked = derive(
        normalized,
        _clashing="array_distinct(filter(_names, (name, n) -> array_position(_names, name) <= n))",
        _lacking=f"array_except(CAST(array({literals(required_columns)}) AS ARRAY<STRING>), _names)",
    )
    return derive(
        checked,
        _refusal="""CASE
            WHEN _names IS NULL THEN 'no header'
            WHEN size(_clashing) > 0 THEN 'clashing columns: ' || array_join(_clashing, ', ')
            WHEN size(_lacking) > 0 THEN 'lacking columns: ' || array_join(_lacking, ', ')
            END""",
    )


def _explode_records(chunks: DataFrame) -> DataFrame:
    """Explode to one row per record, parsed into ``_fields``, or one row for a rejected file."""
    records = derive(
        chunks, record="explode(IF(_refusal IS NULL, records, array(NULL)))"
    )
    return derive(
        derive(records, _fields=pushdown_barrier(_fields("record"))),
        problem="""CASE
            WHEN header IS NULL THEN coalesce(fault, _refusal)
            WHEN record IS NULL THEN _refusal
            WHEN fault IS NOT NULL THEN fault
            WHEN size(_fields) > size(_names) THEN 'too many fields'
            END""",
    )


def _fields(record: str) -> str:
    """Return a SQL expression that splits a CSV record into unquoted fields."""
    quoted_pattern = f'^"({QUOTED_TEXT})"'
    unquoted_sql = f"""replace({regexp_group("field", quoted_pattern)}, '""', '"')
        || regexp_replace(field, {literal(quoted_pattern)}, '')"""
    fields_sql = f"""transform(
        regexp_extract_all(',' || {record}, {literal(f",({FIELD})")}),
        field -> IF(startswith(field, '"'), {unquoted_sql}, field))"""
    return f"""IF(contains({record}, '"'), {fields_sql}, split({record}, ','))"""

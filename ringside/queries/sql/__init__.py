"""DuckDB reference queries that the tests compare the Spark jobs against.

Each file holds one ``SELECT`` over the input tables. It may also select from other files by name.
"""

import re
from importlib.resources import files


def build_statement(query_name: str) -> str:
    """Build a single SQL statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if (
                dependency not in ctes
                and (files(__name__) / f"{dependency}.sql").is_file()
            ):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(query_name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return _expand_macros(f"WITH {clauses}\nSELECT * FROM {query_name}")


# Scalar macros for the SQL files, invoked like ``@strip(name)``. The argument is a plain column
# reference, and a macro may only call those defined after it.
_MACROS = {
    "count": r"TRY_CAST(regexp_extract(@strip(X), '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)",
    "pair": r"""[p
        FOR p IN [[TRY_CAST(n AS BIGINT) FOR n IN regexp_split_to_array(@strip(X), ' +of +')]]
        IF regexp_full_match(@strip(X), '\d+ +of +\d+') AND list_count(p) = 2][1]""",
    "clock": r"""CASE WHEN regexp_full_match(X, '@S*[+-]?\d+@S*:@S*[+-]?\d+@S*') THEN TRY_CAST(
        60 * regexp_extract_all(X, '[+-]?\d+')[1]::HUGEINT
        + regexp_extract_all(X, '[+-]?\d+')[2]::HUGEINT AS BIGINT) END""",
    "long_date": r"""CASE WHEN regexp_full_match(@strip(X), '[A-Za-z]+ \d\d?, \d{4}')
        THEN try_strptime(@strip(X), '%B %d, %Y')::DATE END""",
    "key": r"""CASE WHEN regexp_matches(@strip(X), '^(?i:https?)://[^/?#:]') THEN
        lower(regexp_extract(@strip(X), '^[^:]+://[^/?#]+'))
        || coalesce(nullif(regexp_extract(@strip(X), '^[^:]+://[^/?#]+([^?#]*)', 1), ''), '/')
        || coalesce('?' || nullif(array_to_string(list_sort(regexp_extract_all(
            regexp_extract(@strip(X), '^[^?#]*\?([^#]*)', 1), '[^&]+')), '&'), ''), '') END""",
    "present": """CASE WHEN X NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
        '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan',
        'null') THEN X END""",
    "strip": "regexp_replace(X, '^@S+|@S+$', '', 'g')",
}
_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x1f\x85\pZ]"


def _expand_macros(sql: str) -> str:
    for name, body in _MACROS.items():
        call_pattern = rf"@{name}\(([\w.]+|COLUMNS\(\*(?: EXCLUDE \([\w, ]+\))?\))\)"
        sql = re.sub(
            call_pattern,
            lambda match, body=body: f"({body.replace('X', match[1])})",
            sql,
        )
    return sql.replace("@S", _WHITESPACE_PATTERN)

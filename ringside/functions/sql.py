"""Safe building blocks for Spark SQL expressions."""

import re
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote, names))


def literal(text: str) -> str:
    """Escape text or a regular expression as a SQL string literal."""
    # Spark applies ${name} variable substitution even inside quotes, so escape that too.
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"


def literals(texts: Iterable[str]) -> str:
    """Return a comma-separated list of string literals."""
    return ", ".join(map(literal, texts))


def matches(value: str, pattern: str) -> str:
    """Test whether the regular expression matches anywhere in the value."""
    return f"regexp_like({value}, {literal(pattern)})"


def regexp_group(value: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first match, or an empty string if there is no match."""
    return f"regexp_extract({value}, {literal(pattern)}, {group})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pushdown_barrier(value: str) -> str:
    """Block predicate pushdown so that filters do not recompute an expensive column.

    Catalyst pushes a filter below a projection by inlining the projected expression, but cannot
    push it below the generator that produces the column. Use this as a top-level select expression.
    """
    return f"explode(array({value}))"


def names_where(conditions: Iterable[tuple[str, str]]) -> str:
    """Return an array of the names whose condition is true, preserving input order."""
    items = ", ".join(
        f"IF({predicate}, {literal(name)}, NULL)" for name, predicate in conditions
    )
    return f"array_except(CAST(array({items}) AS ARRAY<STRING>), array(CAST(NULL AS STRING)))"

"""Parse counts, strike statistics and clock times from scraped text. Bad input never fails a job.

Nearly all values are short and unpadded, so each parser tries a fast path that extracts the number
without another regex. The full parsing logic is evaluated only as a fallback.
"""

from collections.abc import Iterable
from functools import reduce

from ringside.functions.sql import regexp_group, let, literal, matches
from ringside.functions.text import PADDING, strip

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SHORT = r"\d{1,15}+"

# From narrowest to widest: each type can hold the values of those before it.
INFERRED_TYPES = ("long", "double", "string")


def _full_match(value: str, pattern: str) -> str:
    return matches(value, rf"^{pattern}\z")


def _extract_group_as(
    value: str, pattern: str, group: int, data_type: str = "BIGINT"
) -> str:
    return f"try_cast({regexp_group(value, pattern, group)} AS {data_type})"


def _when_stripped_matches(value: str, pattern: str, result: str) -> str:
    """Return ``result`` if the stripped value, bound to ``_text``, fully matches; else null."""
    return let(
        "_text", strip(value), f"IF({_full_match('_text', pattern)}, {result}, NULL)"
    )


def _split_part_as_bigint(value: str, separator: str, index: int) -> str:
    return f"bigint(substring_index({value}, {literal(separator)}, {index}))"


def to_long(value: str) -> str:
    """Parse a 64-bit integer, allowing a trailing ``.0``. Return null if invalid."""
    integer_part = "try_cast(substring_index(_text, '.', 1) AS BIGINT)"
    fallback = _when_stripped_matches(value, rf"{_INTEGER}(?:\.0)?", integer_part)
    return f"IF({_full_match(value, _SHORT)}, bigint({value}), {fallback})"


def to_double(value: str) -> str:
    """Parse a decimal number, or return null. A plain cast would also accept ``1d`` and ``inf``."""
    return _when_stripped_matches(value, _DECIMAL, "double(_text)")


def type_rank(value: str) -> str:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits. Nulls stay null."""
    as_long = _when_stripped_matches(value, _INTEGER, "try_cast(_text AS BIGINT)")
    return f"""CASE
        WHEN {value} IS NULL THEN NULL
        WHEN NOT {_full_match(value, PADDING + _DECIMAL + PADDING)} THEN 2
        WHEN {_full_match(value, _SHORT)} OR {as_long} IS NOT NULL THEN 0
        ELSE 1 END"""


def extract_number_pair(value: str, pattern: str) -> tuple[str, str]:
    """Extract the pattern's two capture groups as integers.

    Both are null unless the stripped value fully matches and both numbers fit in 64 bits.
    """
    first = _extract_group_as("_text", pattern, 1)
    second = _extract_group_as("_text", pattern, 2)
    return (
        _when_stripped_matches(value, pattern, f"nvl2({second}, {first}, NULL)"),
        _when_stripped_matches(value, pattern, f"nvl2({first}, {second}, NULL)"),
    )


def split_landed(value: str) -> tuple[str, str]:
    """Split a value like ``17 of 40`` into landed and attempted counts, both null if invalid."""
    use_fast_path = _full_match(value, f"{_SHORT} of {_SHORT}")
    landed, attempted = extract_number_pair(value, r"(\d++) ++of ++(\d++)")
    return (
        f"IF({use_fast_path}, {_split_part_as_bigint(value, ' ', 1)}, {landed})",
        f"IF({use_fast_path}, {_split_part_as_bigint(value, ' ', -1)}, {attempted})",
    )


def landed_count(value: str) -> str:
    """Parse the landed count from either ``17 of 40`` or ``17``. Return null if invalid."""
    landed, _ = split_landed(value)
    return f"coalesce({landed}, {to_long(value)})"


def clock_seconds(value: str) -> str:
    """Convert ``m:ss`` to seconds, with no range check (``1:75`` is 135), or null if invalid."""
    pattern = f"({_INTEGER}){PADDING}:{PADDING}({_INTEGER})"
    minutes, seconds = (
        _extract_group_as("_text", pattern, group, "DECIMAL(34, 0)") for group in (1, 2)
    )
    fallback = _when_stripped_matches(
        value, pattern, f"try_cast({minutes} * 60 + {seconds} AS BIGINT)"
    )
    fast_path = f"{_split_part_as_bigint(value, ':', 1)} * 60 + {_split_part_as_bigint(value, ':', -1)}"
    return f"IF({_full_match(value, f'{_SHORT}:{_SHORT}')}, {fast_path}, {fallback})"


def duration_seconds(value: str) -> str:
    """Like ``clock_seconds``, but return 0 for an unrecorded time (null, or no colon)."""
    return f"IF(contains({value}, ':'), {clock_seconds(value)}, 0L)"


def sum_columns(values: Iterable[str]) -> str:
    """Return the row-wise sum, or null if any value is null or the sum overflows."""
    return reduce(lambda acc, value: f"try_add({acc}, {value})", values)

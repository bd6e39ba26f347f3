"""Parse date strings against a known list of formats.

Spark's own pattern parser accepts signed years and three-digit days, and converts through the
session time zone, which loses any days that the zone skipped. These functions instead extract the
year, month and day from the string and cast them directly to a date.
"""

import re
from collections.abc import Mapping

from ringside.functions.sql import regexp_group, literal, literals, matches
from ringside.functions.text import padded_pattern

# English month names, in calendar order.
MONTHS = "january february march april may june july august september october november december".split()
_MONTH_STEMS = [month[:3] for month in MONTHS]

# Supported format tokens. Everything else in a format is matched literally.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": f"(?i:{'|'.join(MONTHS)})",
    "MMM": f"(?i:{'|'.join(_MONTH_STEMS)})",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}

LONG_DATE_FORMAT = "MMMM d, yyyy"
DATE_FORMATS = {"long": LONG_DATE_FORMAT, "short": "MMM d, yyyy", "iso": "yyyy-MM-dd"}


def parse_date_with_format(value: str, fmt: str) -> str:
    """Parse the stripped string, returning null unless it is a valid date in exactly ``fmt``."""
    segments = re.split(f"({'|'.join(_FORMAT_TOKEN_PATTERNS)})", fmt)
    tokens = segments[1::2]
    if sorted(token[0] for token in tokens) != ["M", "d", "y"]:
        raise ValueError(f"A date form needs one year, one month and one day: {fmt!r}")
    pattern = padded_pattern(
        "".join(
            (
                f"({_FORMAT_TOKEN_PATTERNS[s]})"
                if s in _FORMAT_TOKEN_PATTERNS
                else re.escape(s)
            )
            for s in segments
        )
    )
    parts = {
        token[0]: regexp_group(value, pattern, i)
        for i, token in enumerate(tokens, start=1)
    }
    month = parts["M"]
    if "MMM" in fmt:
        month = (
            f"array_position(array({literals(_MONTH_STEMS)}), lower(left({month}, 3)))"
        )
    date = (
        f"try_cast(concat_ws('-', {parts['y']}, string({month}), {parts['d']}) AS DATE)"
    )
    return f"IF({matches(value, pattern)}, {date}, NULL)"


def parse_date(value: str, formats: Mapping[str, str] = DATE_FORMATS) -> str:
    """Parse a date with the first format that succeeds, or return null if none does."""
    return f"coalesce({', '.join(parse_date_with_format(value, fmt) for fmt in formats.values())})"


def detect_date_format(value: str, formats: Mapping[str, str] = DATE_FORMATS) -> str:
    """Return the name of the format that ``parse_date`` would use, or null if none applies."""
    branches = " ".join(
        f"WHEN {parse_date_with_format(value, fmt)} IS NOT NULL THEN {literal(name)}"
        for name, fmt in formats.items()
    )
    return f"CASE {branches} END"


def truncate_to_hour(value: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would apply the session time zone."""
    return f"make_timestamp_ntz(year({value}), month({value}), day({value}), hour({value}), 0, 0)"

"""Normalize whitespace, missing-value tokens and column names."""

from collections.abc import Collection

from ringside.functions.sql import literal, literals

# Every character that Python's str.strip removes. Spark's trim removes only the ASCII space.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a Java regex character class.
SPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]"
PADDING = f"{SPACE}*+"

# The strings that pandas parses as missing values by default.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def padded_pattern(pattern: str) -> str:
    """Anchor a pattern to match the whole value, allowing surrounding whitespace."""
    return rf"^{PADDING}{pattern}{PADDING}\z"


def strip(value: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({value}, {literal(WHITESPACE)})"


def single_line(value: str) -> str:
    """Strip the text and collapse each run of internal whitespace into a single space."""
    return f"trim(regexp_replace({value}, {literal(SPACE + '+')}, ' '))"


def null_if_missing(value: str, tokens: Collection[str] = MISSING_TOKENS) -> str:
    """Replace the value with null if it exactly matches one of the tokens."""
    return f"IF({value} IN ({literals(tokens)}), NULL, {value})" if tokens else value


def column_name(value: str) -> str:
    """Normalize a header to a column name: strip, lowercase and replace spaces with underscores."""
    return f"replace(lower({strip(value)}), ' ', '_')"

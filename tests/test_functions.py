"""Tests for scalar functions. All malformed values and URLs are synthetic test data."""

import sys
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringside.functions import dates, numbers, sql, text, urls
from tests import plain
from tests.helpers import evaluate_expression

MAX_LONG = 2**63 - 1


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(text.WHITESPACE + "a\N{ZERO WIDTH SPACE}é🥊"), min_size=50))
def test_strip_and_single_line_match_python(spark, values):
    actual = evaluate_expression(
        spark, f"array({text.strip('x')}, {text.single_line('x')})", values
    )
    assert actual == [[value.strip(), " ".join(value.split())] for value in values]


def test_null_if_missing_requires_exact_token_match(spark):
    unchanged = {value: value for value in ("none", "--", " ", " N/A", "NAN")}
    assert_expression_results(
        spark,
        text.null_if_missing("x"),
        dict.fromkeys([*text.MISSING_TOKENS, None]) | unchanged,
    )


def test_escapes_sql_literals_and_identifiers(spark):
    special_chars = 'it\'s a `\\d` "%s".\n${spark.app.name}'
    assert evaluate_expression(spark, sql.literal(special_chars), [None]) == [
        special_chars
    ]
    assert (
        spark.range(1).toDF("a.`b` c").selectExpr(sql.quote("a.`b` c")).first()[0] == 0
    )


def test_parses_integers(spark):
    valid = {
        "7": 7,
        " +07\n": 7,
        "-3.0": -3,
        str(MAX_LONG): MAX_LONG,
        str(-MAX_LONG - 1): -MAX_LONG - 1,
    }
    invalid = ("1.5", "1.00", "1e3", "1_0", "٣", "--", "", None, str(MAX_LONG + 1))
    assert_expression_results(
        spark, numbers.to_long("x"), valid | dict.fromkeys(invalid)
    )


def test_parses_doubles(spark):
    valid = {"1": 1.0, "\xa0-.5": -0.5, "2.": 2.0, "1E+3": 1000.0}
    invalid = ("1d", "1f", "inf", "NaN", "0x10", "5:00", ".", " ", None)
    assert_expression_results(
        spark, numbers.to_double("x"), valid | dict.fromkeys(invalid)
    )


def test_parses_landed_and_attempted_strikes(spark):
    valid = {"17 of 40": [17, 40], " 9  of  2\n": [9, 2]}
    invalid = (
        "7 of",
        "7",
        "12/30",
        "1 OF 2",
        "-1 of 2",
        f"1 of {MAX_LONG + 1}",
        f"{MAX_LONG + 1} of 1",
        None,
    )
    expression = "array({}, {})".format(*numbers.split_landed("x"))
    assert_expression_results(
        spark, expression, valid | dict.fromkeys(invalid, [None, None])
    )


def test_parses_durations(spark):
    valid = {
        "4:35": 275,
        "1:75": 135,
        "-1:30": -30,
        " 2 : 03 ": 123,
        f"-1:{MAX_LONG + 60}": MAX_LONG,
    }
    unrecorded = dict.fromkeys(("--", "90", "", None), 0)
    invalid = (
        "1:02:03",
        "a:b",
        "1:",
        "1.5:00",
        "1_0:00",
        f"{MAX_LONG}:0",
        "9" * 50 + ":0",
    )
    assert_expression_results(
        spark,
        numbers.duration_seconds("x"),
        valid | unrecorded | dict.fromkeys(invalid),
    )


def test_sum_returns_null_on_overflow(spark):
    expression = numbers.sum_columns(["bigint(x)", "bigint(y)", "1"])
    assert_expression_results(
        spark,
        expression,
        {("1", "2"): 4, (str(MAX_LONG), "0"): None, ("1", None): None},
    )


def test_parses_dates_and_detects_format(spark):
    expected_date = date(2024, 3, 2)
    valid = {
        "March 02, 2024": (expected_date, "long"),
        "\tMARCH 2, 2024\x85": (expected_date, "long"),
        "mar 2, 2024": (expected_date, "short"),
        "2024-03-02": (expected_date, "iso"),
        "May 1, 2024": (date(2024, 5, 1), "long"),
        "December 30, 2011": (date(2011, 12, 30), "long"),
        "October 10, 1582": (date(1582, 10, 10), "long"),
    }
    invalid = (
        "February 30, 2024",
        "March 002, 2024",
        "2024-3-2",
        "0000-01-01",
        "TBD",
        "",
        None,
    )
    expression = f"struct({dates.parse_date('x')}, {dates.detect_date_format('x')})"
    assert_expression_results(
        spark, expression, valid | dict.fromkeys(invalid, (None, None))
    )


def test_date_formats_are_configurable(spark):
    expression = dates.parse_date("x", {"dotted": "d.M.yyyy"})
    assert_expression_results(
        spark,
        expression,
        {"2.3.2024": date(2024, 3, 2), "2x3x2024": None, "2.13.2024": None},
    )
    with pytest.raises(ValueError, match="one year"):
        dates.parse_date_with_format("x", "MMMM d")


def test_url_key_normalizes_urls(spark):
    valid = {
        " HTTP://Host.Example:8080?b=2&&a=1&a=1#top\n": "http://host.example:8080/?a=1&a=1&b=2",
        "https://Me@Host/Path/a b/ç%2f?": "https://Me@host/Path/a b/ç%2f",
        "http://host/a/../b#x?y": "http://host/a/../b",
    }
    invalid = (
        "/event/1",
        "//host/",
        "ftp://host/",
        "http:///path",
        "http://:80/",
        "",
        None,
    )
    assert_expression_results(spark, urls.url_key("x"), valid | dict.fromkeys(invalid))


def test_resolves_rfc_3986_examples(spark):
    examples = {
        "g": "http://a/b/c/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g:h": None,
        "http:g": None,
    }
    assert_expression_results(
        spark, urls.resolve_url("'http://a/b/c/d;p?q'", "x"), examples
    )


def test_url_functions_match_reference_implementation(spark):
    bases = (
        None,
        "x/y",
        "HTTP://Host",
        "http://h/a//b/./c?q#f",
        "https://u@h:1/a/",
        "ftp://h/a",
    )
    components = (
        ("", " ", "http://h.example", "HTTPS://H", "//h", "//", "mailto:"),
        (
            "",
            "/",
            "/a",
            "a",
            "/a/.b/c.html",
            "/a//../b/",
            "../../é b",
            "/a/..",
            "./",
            "/a" * 3000,
        ),
        ("", "?", "?b=1", "?b=/../&a"),
        ("", "#", "#x", "#x?y\n"),
    )
    cases = list(product(bases, map("".join, product(*components))))
    actual = evaluate_expression(
        spark, f"array({urls.resolve_url('x', 'y')}, {urls.url_key('y')})", cases
    )
    for (base, href), (url, key) in zip(cases, actual):
        assert (url, key) == (plain.resolve_url(base, href), plain.url_key(href)), (
            base,
            href,
        )

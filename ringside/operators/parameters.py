"""Learn from a crawl which query parameters never affect page content (Bar-Yossef et al., 2007).

Pages whose URLs differ in only one parameter are compared by content hash. Groups are aggregated
rather than expanded into pairs, so the cost stays linear in the row count even for a session ID
with millions of values.
"""

from pyspark.sql import DataFrame

from ringside.functions.urls import key_host, key_query_params, key_with_query_params
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize

_RULE_KEY = ["host", "parameter"]
_PARAMETER = "substring_index(piece, '=', 1)"


def parameter_groups(pages: DataFrame) -> DataFrame:
    """Build comparison groups per ``host`` and ``parameter`` from one ``content`` per ``url_key``.

    A group contains the pages that share a ``bare_key`` once the parameter is removed. ``n_pages``
    counts those that have the parameter. ``same_content`` is null for a single-page group.
    """
    pages = materialize(pages.select("url_key", "content"), "contents")
    variants = aggregate_by(
        derive(
            _explode_parameters(pages),
            bare_key=_key_without_parameters("array(parameter)"),
        ),
        [*_RULE_KEY, "bare_key"],
        n_pages="count(*)",
        least="min(content)",
        greatest="max(content)",
    )
    base_pages = pages.selectExpr("url_key AS bare_key", "content")
    same_content_expr = """IF(n_pages > 1 OR content IS NOT NULL,
        least = greatest AND least = coalesce(content, least), NULL) AS same_content"""
    groups = salted_join(
        materialize(variants, "variants"), base_pages, "bare_key", "left"
    )
    return groups.selectExpr(*_RULE_KEY, "bare_key", "n_pages", same_content_expr)


def parameter_rules(groups: DataFrame) -> DataFrame:
    """Aggregate ``parameter_groups`` into one rule per host and parameter.

    A parameter is ``droppable`` if it has support and no counterexamples.
    """
    rules = aggregate_by(
        groups,
        _RULE_KEY,
        n_pages="sum(n_pages)",
        support="count_if(same_content)",
        counterexamples="count_if(NOT same_content)",
    )
    return derive(rules, droppable="support > 0 AND counterexamples = 0")


def with_short_keys(requests: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``short_key``: the ``url_key`` without the parameters that are droppable on its host."""
    keys = requests.select("url_key").filter("contains(url_key, '?')").distinct()
    droppable = materialize(rules.filter("droppable").select(_RULE_KEY), "droppable")
    params_to_drop = salted_join(
        _explode_parameters(materialize(keys, "keys")),
        droppable,
        _RULE_KEY,
        "left_semi",
    )
    short_keys = aggregate_by(
        params_to_drop, ["url_key"], names="collect_list(parameter)"
    )
    short_keys = short_keys.selectExpr(
        "url_key", f"{_key_without_parameters('names')} AS _short"
    )
    joined = salted_join(
        requests, materialize(short_keys, "short-keys"), "url_key", "left"
    )
    return derive(joined, short_key="coalesce(_short, url_key)").drop("_short")


def _explode_parameters(df: DataFrame) -> DataFrame:
    names = f"array_distinct(transform({key_query_params('url_key')}, piece -> {_PARAMETER}))"
    return derive(df, host=key_host("url_key"), parameter=f"explode({names})")


def _key_without_parameters(names: str) -> str:
    remaining_params = f"filter({key_query_params('url_key')}, piece -> NOT array_contains({names}, {_PARAMETER}))"
    return key_with_query_params("url_key", remaining_params)

"""Compute crawl depths from the link graph and plan the frontier for the next crawl."""

from functools import reduce

from pyspark.sql import DataFrame

from ringside.functions.markup import FieldSelector
from ringside.functions.sql import literals
from ringside.functions.urls import key_host
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import BASE_FIELD, extract_lists, resolve_base_url
from ringside.operators.fetches import (
    FETCH_ORDER,
    latest_fetch,
    resolve_redirects,
    usable_fetches,
)
from ringside.operators.graphs import shortest_depths
from ringside.operators.links import (
    explode_links,
    filter_valid_urls,
    link_requests,
    seed_urls,
)
from ringside.operators.sequences import with_position
from ringside.plans.harvest import harvest
from ringside.workspace import materialize

# HTTP statuses for transient failures: timeouts, throttling, and server or gateway errors.
RETRY_STATUSES = (408, 429, 500, 502, 503, 504, 522, 524)


def crawl_depths(start_urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return every URL key reachable from the start pages, with its ``depth`` and ``has_page``."""
    fields = {**BASE_FIELD, "hrefs": FieldSelector("a", "href")}
    extracted = resolve_base_url(extract_lists(usable_fetches(fetches), fields))
    extracted = derive(extracted, hrefs="array_distinct(hrefs)").drop("url")
    pages = materialize(latest_fetch(extracted).drop(*FETCH_ORDER), "anchors")

    links = explode_links(pages, ["url_key AS src"])
    edges = links.selectExpr("src", "url_key AS dst").filter("dst IS NOT NULL")
    seeds = filter_valid_urls(seed_urls(start_urls)).selectExpr("url_key AS node")
    depths = shortest_depths(materialize(edges, "edges"), seeds)

    stored_pages = pages.selectExpr("url_key AS node", "true AS stored")
    return depths.join(stored_pages, "node", "left").selectExpr(
        "node AS url_key", "depth", "stored IS NOT NULL AS has_page"
    )


def plan_next_crawl(
    start_urls: DataFrame, fetches: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a queue of URL keys to fetch per ``host``, each with the first matching ``reason``.

    In priority order, the reasons are ``seed`` (a start page), ``retry`` (the latest fetch was a
    transient failure), ``incomplete`` (rejected by the harvest), ``missing`` (visited by the
    harvest but unfetched), ``redirect`` (an unfetched redirect target) and ``new`` (linked but
    unfetched). Queues are sorted by priority, then by ``n_links`` descending. A host's queue may
    span many tasks.
    """
    latest_fetches = latest_fetch(
        filter_valid_urls(fetches).select("url_key", *FETCH_ORDER, "status")
    )
    link_counts = aggregate_by(
        link_requests(links), ["url_key"], n_links="count(DISTINCT link_id)"
    )
    harvest_result = harvest(start_urls, fetches)
    unfetched_redirects = resolve_redirects(fetches).filter("outcome = 'unfetched'")
    signals = [
        harvest_result.seeds.selectExpr("url_key", "true AS seed"),
        latest_fetches.selectExpr(
            "url_key", f"coalesce(status IN {RETRY_STATUSES}, true) AS retry"
        ),
        harvest_result.visits.selectExpr(
            "url_key", "coalesce(size(absent) > 0, false) AS incomplete"
        ),
        unfetched_redirects.selectExpr("final_key AS url_key", "true AS redirect"),
        link_counts,
    ]
    signals = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), signals)
    signals_by_url = aggregate_by(
        signals, ["url_key"], **{name: f"max({name})" for name in signals.columns[1:]}
    )

    # ``retry`` is non-null if the key was fetched, and ``incomplete`` if it was visited.
    reasons = {
        "seed": "seed",
        "retry": "retry",
        "incomplete": "incomplete",
        "missing": "incomplete IS NOT NULL AND retry IS NULL",
        "redirect": "redirect",
        "new": "n_links IS NOT NULL AND retry IS NULL",
    }
    priority = f"int(array_position(array({', '.join(reasons.values())}), true))"
    frontier = derive(signals_by_url, urgency=priority).filter(
        "urgency > 0 AND url_key IS NOT NULL"
    )
    frontier = frontier.selectExpr(
        "url_key",
        f"{key_host('url_key')} AS host",
        "urgency",
        "-coalesce(n_links, 0) AS rarity",
    )
    return with_position(
        frontier, ["host"], ["urgency", "rarity", "url_key"]
    ).selectExpr(
        "url_key",
        "host",
        f"element_at(array({literals(reasons)}), urgency) AS reason",
        "-rarity AS n_links",
        "position",
    )

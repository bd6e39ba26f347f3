"""Replay the harvest like a live crawler, following redirects and percent-encoding URLs."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringside.functions.dates import DATE_FORMATS
from ringside.functions.sql import literals
from ringside.functions.urls import percent_encoded
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.fetches import latest_fetch, resolve_redirects, usable_fetches
from ringside.operators.skew import salted_join
from ringside.plans import layout
from ringside.plans.harvest import FIGHT, LEVELS, digest_pages, listing_requests, walk
from ringside.plans.wrangle import SITE_DATE_FORMS, clean_fights
from ringside.schemas import CLEAN_FIGHT_COLUMNS
from ringside.workspace import materialize


class ReplayResult(NamedTuple):
    """The cleaned ``fights``, each with its minimum redirect count as ``hops``, and ``rejects``.

    Rejects are incomplete pages and requests whose redirects did not resolve to a page.
    """

    fights: DataFrame
    rejects: DataFrame


def replay_crawl(
    start_urls: DataFrame,
    fetches: DataFrame,
    encode_keys: bool = True,
    follow_redirects: bool = True,
    all_date_forms: bool = True,
) -> ReplayResult:
    """Harvest and clean the fights. With all three options off, this is the standard harvest.

    ``encode_keys`` treats the plain and percent-encoded forms of a URL as the same page. With
    ``follow_redirects``, a key whose latest fetch is a redirect resolves to the end of its chain,
    even if it previously returned a page. ``all_date_forms`` also parses short and ISO dates.
    """
    normalize_key = percent_encoded if encode_keys else str
    digests = derive(
        digest_pages(usable_fetches(fetches), layout.CLEANER_VALUES),
        url_key=normalize_key("url_key"),
        event_keys=f"transform(event_keys, link -> {normalize_key('link')})",
        fight_keys=f"transform(fight_keys, link -> {normalize_key('link')})",
    )
    digests = materialize(latest_fetch(digests), "digests")
    chains = resolve_redirects(
        fetches.filter(str(follow_redirects)), identity=normalize_key
    )
    resolver = _RedirectResolver(materialize(chains, "redirects"))

    seeds = derive(listing_requests(start_urls), url_key=normalize_key("url_key"))
    crawl = walk(
        seeds, lambda requests: digests, layout.CLEANER_VALUES, reroute=resolver
    ).stored()

    requests = resolver.requests()
    fight_requests = requests.filter(f"level = {FIGHT}").selectExpr(
        "final_key AS url_key", "hops"
    )
    min_hops = aggregate_by(fight_requests, ["url_key"], hops="min(hops)")
    fights = crawl.keyed_fights().join(min_hops, "url_key")
    cleaned = clean_fights(
        fights, date_forms=DATE_FORMATS if all_date_forms else SITE_DATE_FORMS
    )

    page_keys = digests.selectExpr("url_key AS final_key")
    redirected = requests.filter("outcome != 'ok'").distinct()
    unresolved = salted_join(
        redirected, page_keys, "final_key", "left_anti"
    ).selectExpr(
        "url_key",
        f"array({literals(LEVELS)})[level] AS level",
        "'redirect: ' || outcome AS reason",
    )
    rejects = crawl.rejects().unionByName(unresolved, allowMissingColumns=True)
    return ReplayResult(cleaned.select(*CLEAN_FIGHT_COLUMNS, "hops"), rejects)


class _RedirectResolver:
    """Resolves each crawl level's requests to their final redirect targets and records them."""

    def __init__(self, chains: DataFrame):
        self._chains, self._levels = chains, []

    def __call__(self, requests: DataFrame) -> DataFrame:
        unique_requests = materialize(
            requests.filter("url_key IS NOT NULL").distinct(), "requests"
        )
        resolved = derive(
            salted_join(unique_requests, self._chains, "url_key", "left"),
            final_key="nvl2(outcome, final_key, url_key)",
            hops="nvl2(outcome, hops, 0)",
        )
        self._levels.append(resolved.select("level", *self._chains.columns))
        return derive(resolved, url_key="final_key").select(requests.columns)

    def requests(self) -> DataFrame:
        """Return all requests so far, with ``level``, ``final_key``, ``hops`` and ``outcome``."""
        return reduce(DataFrame.union, self._levels)

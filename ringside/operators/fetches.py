"""Views over a fetch log, in which a URL may have been requested any number of times."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ringside.functions.sql import pushdown_barrier
from ringside.functions.urls import resolve_url, url_key
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.graphs import resolve_chains
from ringside.operators.links import filter_valid_urls
from ringside.operators.sequences import asof_join, collapse_runs
from ringside.operators.skew import salted_join
from ringside.operators.versions import latest
from ringside.workspace import materialize

USABLE = "(status IS NOT NULL AND status >= 200 AND status < 300 AND html IS NOT NULL)"
FETCH_ORDER = ("fetched_at", "fetch_id")
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Keep 2xx responses that have a body. Without a ``status`` column, only check for a body."""
    return pages.filter(USABLE if "status" in pages.columns else "html IS NOT NULL")


def usable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the usable fetches of valid URLs, adding ``url_key`` and dropping the status."""
    return filter_valid_urls(usable_pages(fetches)).select(
        "url_key", "fetch_id", "url", "fetched_at", "html"
    )


def latest_fetch(fetches: DataFrame) -> DataFrame:
    """Keep the latest row per ``url_key``, breaking ties by the highest ``fetch_id``."""
    return latest(fetches, ["url_key"], FETCH_ORDER)


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest usable fetch per URL key, with the usable fetch count as ``n_fetches``.

    The count is a separate aggregation. Combining it with the deduplication would prevent
    superseded bodies from being dropped before the shuffle.
    """
    usable = usable_fetches(fetches)
    counts = aggregate_by(usable, ["url_key"], n_fetches="count(DISTINCT fetch_id)")
    return latest_fetch(usable).join(counts, "url_key")


def requested_keys(fetches: DataFrame) -> DataFrame:
    """Return the distinct requested URL keys, regardless of outcome. Bodies are not read."""
    return filter_valid_urls(fetches.select("url")).select("url_key").distinct()


def failed_requests(fetches: DataFrame) -> DataFrame:
    """Return the URL keys with no usable fetch, along with attempt statistics and the last status."""
    attempts = aggregate_by(
        filter_valid_urls(fetches),
        ["url_key"],
        n_attempts="count(DISTINCT fetch_id)",
        first_tried_at="min(fetched_at)",
        last_tried_at="max(fetched_at)",
        last_status="max(struct(fetched_at, fetch_id, status)).status",
        succeeded=f"bool_or({USABLE})",
    )
    return attempts.filter("NOT succeeded").drop("succeeded")


def page_versions(fetches: DataFrame) -> DataFrame:
    """Collapse each key's consecutive usable fetches of identical HTML into versions with validity ranges."""
    versions = _content_runs(fetches)
    end_times = versions.selectExpr(
        "url_key", "run - 1 AS run", "first.fetched_at AS valid_to"
    )
    return versions.join(end_times, ["url_key", "run"], "left").selectExpr(
        "url_key",
        "int(run) AS version",
        "first.fetch_id AS first_fetch_id",
        "first.fetched_at AS valid_from",
        "valid_to",
        "length AS n_fetches",
    )


def page_change_rates(fetches: DataFrame) -> DataFrame:
    """Estimate how often each page changes, for recrawl scheduling.

    Polling misses changes between fetches, so the fraction of intervals with a change is corrected
    following Cho and Garcia-Molina (2003). Pages with only one fetch timestamp are excluded.
    """
    page_stats = aggregate_by(
        _content_runs(fetches),
        ["url_key"],
        n_fetches="sum(length)",
        n_changes="count(*) - 1",
        days="timestampdiff(MICROSECOND, min(first.fetched_at), max(last.fetched_at)) / 864e8",
    )
    changes_per_interval = "ln((n_fetches - 0.5D) / (n_fetches - 0.5D - n_changes))"
    rate = f"{changes_per_interval} * (n_fetches - 1) / days"
    return derive(page_stats.filter("days > 0"), changes_per_day=rate)


def link_freshness(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Join ``link_requests`` to each target's last fetch as of ``found_at`` and to its next fetch.

    ``age_seconds`` is the time since the last fetch, and ``wait_seconds`` is the time until the next.
    Both are rounded down, and null if there is no such fetch. Failed fetches are included, and
    timestamp ties are broken by the highest ``fetch_id``. Bodies are not read.
    """
    fetch_log = filter_valid_urls(fetches.select("url", *FETCH_ORDER, "status")).drop(
        "url"
    )
    fetch_log = materialize(
        latest(fetch_log, ["url_key", "fetched_at"], ["fetch_id"]), "attempts"
    )

    def select_attempts(alias: str) -> DataFrame:
        attempt = f"struct(fetched_at, fetch_id, status) AS {alias}"
        return fetch_log.selectExpr("url_key", "fetched_at AS found_at", attempt)

    links = requests.select("link_id", "url_key", "found_at").distinct()
    joined = asof_join(links, select_attempts("earlier"), ["url_key"], "found_at")
    joined = asof_join(
        joined,
        select_attempts("later"),
        ["url_key"],
        "found_at",
        strict=True,
        forward=True,
    )
    return joined.selectExpr(
        *links.columns,
        "earlier.fetch_id AS last_fetch_id",
        "earlier.status AS last_status",
        "timestampdiff(SECOND, earlier.fetched_at, found_at) AS age_seconds",
        "later.fetch_id AS next_fetch_id",
        "later.status AS next_status",
        "timestampdiff(SECOND, found_at, later.fetched_at) AS wait_seconds",
    )


def content_digests(fetches: DataFrame) -> DataFrame:
    """Return the usable fetches with the body replaced by its SHA-256 digest, ``content``."""
    digest_expr = "unhex(sha2(html, 256)) AS content"
    return usable_fetches(fetches).selectExpr("url_key", *FETCH_ORDER, digest_expr)


def _content_runs(fetches: DataFrame) -> DataFrame:
    return collapse_runs(
        content_digests(fetches).distinct(), ["url_key"], FETCH_ORDER, "content"
    )


def resolve_redirects(
    fetches: DataFrame, max_hops: int = 20, identity: Callable[[str], str] = str
) -> DataFrame:
    """Return ``final_key``, ``hops`` and ``outcome`` for each key whose latest fetch is a redirect.

    The outcome is ``ok``, ``failed`` or ``unfetched`` based on the final key's latest fetch, or
    ``too_many`` for a loop or a chain longer than ``max_hops``. ``identity`` builds a SQL expression
    that further normalizes the keys, such as ``percent_encoded``.
    """
    responses = filter_valid_urls(fetches).selectExpr(
        f"{identity('url_key')} AS url_key",
        "url",
        *FETCH_ORDER,
        f"IF(status IN {REDIRECT_STATUSES}, redirect_to, NULL) AS href",
        f"IF({USABLE}, 'ok', 'failed') AS outcome",
    )
    latest_responses = derive(
        latest_fetch(responses), url=pushdown_barrier(resolve_url("url", "href"))
    )
    latest_responses = latest_responses.selectExpr(
        "url_key AS src", f"{url_key('url')} AS dst", "outcome"
    )
    latest_responses = materialize(
        derive(latest_responses, dst=identity("dst")), "responses"
    )

    chains = resolve_chains(
        latest_responses.filter("dst IS NOT NULL").select("src", "dst"), max_hops
    )
    outcomes = latest_responses.selectExpr("src AS dst", "outcome")
    return salted_join(chains, outcomes, "dst", "left").selectExpr(
        "src AS url_key",
        "dst AS final_key",
        "hops",
        "IF(dst IS NULL, 'too_many', coalesce(outcome, 'unfetched')) AS outcome",
    )

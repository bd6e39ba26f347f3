"""Build a fight update feed from the fetch log, with a point-in-time join to events."""

from pyspark.sql import DataFrame

from ringside.operators.extraction import is_complete, split_complete
from ringside.operators.fetches import FETCH_ORDER, usable_fetches
from ringside.operators.intervals import min_valid_value, with_validity
from ringside.operators.skew import salted_join
from ringside.plans import layout
from ringside.plans.harvest import digest_pages
from ringside.workspace import materialize


def build_update_feed(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the usable fight page fetches into updates and rejects, one row per fetch.

    Updates have the ``fight_updates`` columns, plus the ``event_key`` and ``event_fetch_id`` that
    supplied the date and location. Among events whose latest page at fetch time was complete and
    linked to the fight, the smallest key is chosen, so later fetches never change a row. Rejects
    have a ``reason``: either the missing fields or that no event matched.
    """
    kind = layout.page_kind("url_key")
    pages = usable_fetches(fetches).filter(f"{kind} IN ('event', 'fight')")
    digests = digest_pages(pages, layout.CLEANER_VALUES).drop(
        "url", "event_hrefs", "event_keys"
    )
    digests = materialize(digests.distinct(), "digests")

    events = with_validity(digests.filter(f"{kind} = 'event'"), "url_key", FETCH_ORDER)
    fight_events = events.filter(is_complete(layout.EVENT_HEADER)).selectExpr(
        "explode(array_distinct(array_compact(fight_keys))) AS fight_key",
        "valid_from",
        "valid_to",
        "struct(url_key AS event_key, fetch_id AS event_fetch_id, date, location) AS value",
    )
    fight_events = materialize(
        fight_events.withColumnRenamed("fight_key", "url_key"), "listings"
    )

    scrapes, incomplete = split_complete(
        digests.filter(f"{kind} = 'fight'"), layout.CLEANER_VALUES
    )
    events_as_of = materialize(
        min_valid_value(scrapes, fight_events, "url_key", "fetched_at"), "contexts"
    )
    enriched = salted_join(scrapes, events_as_of, ["url_key", "fetched_at"], "left")
    feed = enriched.filter("value IS NOT NULL").selectExpr(
        *("fetch_id AS update_id", "fetched_at AS scraped_at", "url_key AS fight_link"),
        *("value.date", "value.location", *layout.CLEANER_VALUES),
        *("value.event_key", "value.event_fetch_id"),
    )
    fetch_columns = ("fetch_id", "fetched_at", "url_key")
    unmatched = enriched.filter("value IS NULL").selectExpr(
        *fetch_columns, "'no event' AS reason"
    )
    return feed, incomplete.select(*fetch_columns, "reason").union(unmatched)

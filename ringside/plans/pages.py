"""Tables extracted from all stored event and fight pages, including those with no inbound links.

Each job takes the fetch log and extracts fields before deduplicating to the latest fetch per page,
so only a few short values per page are shuffled, never the HTML.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ringside.functions.markup import RowExtractor, FieldSelector
from ringside.functions.numbers import extract_number_pair
from ringside.functions.sql import literal
from ringside.functions.text import strip
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import (
    BASE_FIELD,
    TextField,
    extract_fields,
    extract_table_cells,
    flat_map_pages,
    is_complete,
    resolve_base_url,
    split_complete,
)
from ringside.operators.fetches import FETCH_ORDER, latest_fetch, usable_fetches
from ringside.operators.links import explode_links
from ringside.operators.skew import salted_join
from ringside.plans import layout
from ringside.workspace import materialize


def fetches_of_kind(fetches: DataFrame, kind: str) -> DataFrame:
    """Return the usable fetches of one page kind, with their ``url_key``."""
    return usable_fetches(fetches).filter(
        f"{layout.page_kind('url_key')} = {literal(kind)}"
    )


def current_values(
    fetches: DataFrame,
    kind: str,
    fields: Mapping[str, TextField],
    **links: FieldSelector,
) -> DataFrame:
    """Extract fields from the latest pages of one kind, dropping pages missing a required field.

    Any ``links`` are added as array columns, along with the ``base_url`` to resolve them against.
    """
    return _latest_values(fetches_of_kind(fetches, kind), fields, **links).filter(
        is_complete(fields)
    )


def _latest_values(
    pages: DataFrame, fields: Mapping[str, TextField], **links: FieldSelector
) -> DataFrame:
    extracted = extract_fields(
        pages, {**fields, **links, **(BASE_FIELD if links else {})}
    )
    extracted = resolve_base_url(extracted) if links else extracted
    return latest_fetch(extracted.drop("url")).drop(*FETCH_ORDER)


def page_titles(fetches: DataFrame) -> DataFrame:
    """Return the ``fetch_id`` and ``title`` of each page's latest usable fetch."""
    titles = extract_fields(
        usable_fetches(fetches).drop("url"), {"title": TextField("title")}
    )
    return latest_fetch(titles).drop("fetched_at")


def event_headers(fetches: DataFrame) -> DataFrame:
    """Extract the date and location of each event."""
    return current_values(fetches, "event", layout.EVENT_HEADER)


def fight_participants(fetches: DataFrame) -> DataFrame:
    """Extract both fighters' names, nicknames and outcomes for each fight."""
    return current_values(fetches, "fight", layout.PARTICIPANTS)


def fight_results(fetches: DataFrame) -> DataFrame:
    """Extract each fight's result: method, round, time, format, referee and details."""
    return current_values(fetches, "fight", layout.RESULT)


def fight_totals(fetches: DataFrame) -> DataFrame:
    """Extract both fighters' knockdowns, significant strikes and total strikes for each fight."""
    return current_values(fetches, "fight", layout.TOTALS)


def fight_links(fetches: DataFrame) -> DataFrame:
    """Extract each event's links to fights with a winner, along with its date and location."""
    events = current_values(
        fetches, "event", layout.EVENT_HEADER, hrefs=layout.WON_FIGHT_LINKS
    )
    links = explode_links(events, ["url_key AS event_key", "date", "location"])
    return links.selectExpr(
        "event_key", "pos", "href", "url_key AS fight_key", "date", "location"
    )


def skipped_fights(fetches: DataFrame) -> DataFrame:
    """Return the fights that a harvest skips because their event links have no winner flag."""
    # Only the key is needed from non-event pages. Keep them with empty HTML to avoid a second scan.
    html_expr = f"IF({layout.page_kind('url_key')} = 'event', html, '')"
    pages = _latest_values(
        derive(usable_fetches(fetches), html=html_expr),
        layout.EVENT_HEADER,
        listed=layout.ALL_FIGHT_LINKS,
        flagged=layout.WON_FIGHT_LINKS,
    )
    pages = materialize(pages, "pages")
    events = pages.filter(is_complete(layout.EVENT_HEADER))
    link_arrays = events.selectExpr(
        "*", "stack(2, false, listed, true, flagged) AS (won, hrefs)"
    )
    links = explode_links(
        link_arrays, ["url_key AS event_key", "date", "location", "won"]
    )
    fights = aggregate_by(
        links, ["event_key", "url_key", "date", "location"], won="bool_or(won)"
    )
    skipped = materialize(fights.filter("url_key IS NOT NULL AND NOT won"), "skipped")
    stored_keys = pages.selectExpr("url_key", "true AS stored")
    return salted_join(skipped, stored_keys, "url_key", "left").selectExpr(
        "event_key",
        "url_key AS fight_key",
        "date",
        "location",
        "stored IS NOT NULL AS has_page",
    )


def round_strikes(fetches: DataFrame) -> DataFrame:
    """Extract each fight's significant strikes table, one row per round."""
    pages = fetches_of_kind(fetches, "fight").drop("url")
    rounds = extract_table_cells(
        pages, layout.ROUND_ROWS, layout.ROUND_CELLS, latest_fetch
    )
    return rounds.drop(*FETCH_ORDER)


def scorecards(fetches: DataFrame) -> DataFrame:
    """Extract the judges' scores, which are nested too deeply to appear in ``details``."""
    pages = fetches_of_kind(fetches, "fight").drop("url")
    extractor = RowExtractor(
        [FieldSelector("> span"), FieldSelector("")], rows=layout.SCORECARDS
    )
    cards = flat_map_pages(
        pages, extractor, "names array<string>, texts array<string>", latest_fetch
    )
    score_1, score_2 = extract_number_pair(
        "array_join(texts, '')", r"(\d++) - (\d++)\.?"
    )
    cards = derive(
        cards, judge=strip("get(names, 0)"), score_1=score_1, score_2=score_2
    )
    return cards.drop("names", "texts", *FETCH_ORDER)


def incomplete_fights(fetches: DataFrame) -> DataFrame:
    """Return the stored fight pages that a harvest would reject, with their missing fields."""
    extracted = extract_fields(fetches_of_kind(fetches, "fight"), layout.FIGHT_VALUES)
    _, rejects = split_complete(latest_fetch(extracted), layout.FIGHT_VALUES)
    return rejects.select("url_key", "fetch_id", "n_absent", "reason")


def selector_drift(fetches: DataFrame) -> DataFrame:
    """Count the fetched fight pages on which each field is missing or blank, by day.

    A spike in ``absent_share`` marks the day a site changed its layout.
    """
    extracted = extract_fields(fetches_of_kind(fetches, "fight"), layout.FIGHT_VALUES)
    # True means blank and null means missing. Few patterns occur, so aggregate before unpivoting.
    blank_flags = ", ".join(f"{name} = ''" for name in layout.FIGHT_VALUES)
    pages = extracted.selectExpr(
        "fetch_id", "date(fetched_at) AS day", f"array({blank_flags}) AS blanks"
    )
    patterns = aggregate_by(pages.distinct(), ["day", "blanks"], n="count(*)")
    map_args = ", ".join(
        f"'{name}', blanks[{i}]" for i, name in enumerate(layout.FIGHT_VALUES)
    )
    counts = aggregate_by(
        patterns.selectExpr("day", "n", f"explode(map({map_args})) AS (field, blank)"),
        ["day", "field"],
        n_pages="sum(n)",
        n_absent="sum(IF(blank IS NULL, n, 0))",
        n_blank="sum(IF(blank, n, 0))",
    )
    return derive(counts, absent_share="n_absent / n_pages")

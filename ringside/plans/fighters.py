"""Extract fighters, keyed by profile URL, and reconcile their fights with their profile pages."""

from pyspark.sql import DataFrame

from ringside.functions.markup import RowExtractor, FieldSelector
from ringside.functions.text import strip
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import BASE_FIELD, flat_map_pages, resolve_base_url
from ringside.operators.fetches import latest_fetch, usable_fetches
from ringside.operators.links import explode_links
from ringside.plans import layout
from ringside.workspace import materialize

_PAGE_SCHEMA = """base_url array<string>, hrefs array<string>,
    people array<struct<hrefs array<string>, texts array<string>>>"""


def harvest_fighters(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fighters linked from stored fight pages, and their missing fights.

    ``name`` is the fighter's most frequent name and ``n_fights`` counts the fight pages they appear
    on. ``n_listed`` counts the fights on their profile, and ``n_missing`` counts the listed fights
    with no matching appearance. Both are null if the profile page is not stored.
    """
    pages = _current_pages(fetches)
    fights = pages.filter(f"{layout.page_kind('url_key')} = 'fight'")
    participants = fights.selectExpr(
        "url_key AS fight_key", "base_url", "inline(people)"
    )
    name_expr = strip("array_join(texts, '')")
    appearances = explode_links(
        participants, ["fight_key", f"nullif({name_expr}, '') AS name"]
    )
    appearances = appearances.selectExpr("url_key AS fighter_key", "fight_key", "name")
    appearances = materialize(
        appearances.filter("fighter_key IS NOT NULL"), "appearances"
    )
    listed_fights = explode_links(pages, ["url_key AS fighter_key"]).filter(
        "url_key IS NOT NULL"
    )

    references = appearances.selectExpr(
        "fighter_key", "fight_key", "true AS appears"
    ).union(listed_fights.selectExpr("fighter_key", "url_key", "false"))
    pairs = aggregate_by(
        references,
        ["fighter_key", "fight_key"],
        seen="any(appears)",
        listed="any(NOT appears)",
    )
    pairs = materialize(pairs, "pairs")
    counts = aggregate_by(
        pairs,
        ["fighter_key"],
        n_fights="count_if(seen)",
        n_listed="count_if(listed)",
        n_missing="count_if(NOT seen)",
    )
    name_counts = aggregate_by(appearances, ["fighter_key", "name"], n="count(name)")
    names = aggregate_by(
        name_counts, ["fighter_key"], name="min(struct(-n, name)).name"
    )
    profiles = pages.selectExpr("url_key AS fighter_key", "true AS has_profile")
    fighters = names.join(counts, "fighter_key").join(profiles, "fighter_key", "left")
    count_exprs = {
        col: f"IF(has_profile, {col}, NULL)" for col in ("n_listed", "n_missing")
    }
    fighters = materialize(
        derive(fighters, **count_exprs).drop("has_profile"), "fighters"
    )
    missing_fights = pairs.filter("NOT seen").join(fighters, "fighter_key", "left_semi")
    return fighters, missing_fights.select("fighter_key", "fight_key")


def _current_pages(fetches: DataFrame) -> DataFrame:
    """Extract fight links (``hrefs``) and fighter links (``people``) from each current page."""
    extract_links = RowExtractor([*BASE_FIELD.values(), layout.ALL_FIGHT_LINKS])
    extract_fighters = RowExtractor(
        [FieldSelector("", "href"), FieldSelector("")], rows=layout.FIGHTER_LINKS
    )
    parsed = flat_map_pages(
        usable_fetches(fetches),
        lambda html: [(*extract_links(html)[0], extract_fighters(html))],
        _PAGE_SCHEMA,
    )
    return materialize(
        latest_fetch(resolve_base_url(parsed).drop("url", "pos")), "pages"
    )

"""A harvest that also recovers fights otherwise lost to soft error pages and layout changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ringside.functions.sql import literal, quote
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import TextField
from ringside.operators.fetches import latest_fetch, usable_fetches
from ringside.operators.induction import repair_selectors
from ringside.operators.templates import drop_soft_errors, page_templates
from ringside.plans import layout
from ringside.plans.harvest import digest_pages, listing_requests, walk
from ringside.plans.pages import fetches_of_kind
from ringside.workspace import materialize


def salvage_fights(
    start_urls: DataFrame,
    fetches: DataFrame,
    fields: Mapping[str, TextField] = layout.CLEANER_VALUES,
) -> tuple[DataFrame, DataFrame]:
    """Return the harvested fights and the pages that are still rejected.

    A soft error (an error page with a success status) does not replace the previous fetch. Fields
    that their selectors miss are filled using learned selectors and listed in ``repaired``, which
    is null if there are none.
    """
    templates = materialize(page_templates(fetches), "templates")

    def get_latest_valid(parsed: DataFrame) -> DataFrame:
        return latest_fetch(drop_soft_errors(parsed, templates))

    pages = fetches_of_kind(fetches, "fight").drop("url")
    recovered = repair_selectors(
        pages, fields, "url_key", choose=get_latest_valid
    ).values.dropna()
    patch_expr = "map_from_entries(sort_array(collect_list(struct(field, value))))"
    patches = materialize(
        aggregate_by(recovered, ["url_key"], patch=patch_expr), "patches"
    )

    digests = get_latest_valid(digest_pages(usable_fetches(fetches), fields))
    fill_exprs = {
        name: f"coalesce({quote(name)}, patch[{literal(name)}])" for name in fields
    }
    digests = materialize(
        derive(digests.join(patches, "url_key", "left"), **fill_exprs), "digests"
    )
    crawl = walk(
        listing_requests(start_urls), lambda requests: digests, fields
    ).stored()

    repaired = patches.selectExpr(
        "url_key", "array_join(map_keys(patch), ',') AS repaired"
    )
    return (
        crawl.keyed_fights().join(repaired, "url_key", "left").drop("url_key"),
        crawl.rejects(),
    )

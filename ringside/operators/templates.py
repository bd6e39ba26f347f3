"""Detect page templates by clustering responses on tag structure, ignoring their text."""

from pyspark.sql import DataFrame

from ringside.functions.outline import TagPathHasher
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.extraction import flat_map_pages
from ringside.operators.similar_sets import LshConfig, cluster_similar_sets
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


def page_templates(fetches: DataFrame, config: LshConfig = LshConfig()) -> DataFrame:
    """Return ``n_paths``, ``template_id`` and ``soft_error`` for each ``fetch_id`` with a body.

    A page's *shape* is the set of its elements' tag paths. Identical and transitively similar
    shapes share a template, identified by its smallest ``fetch_id``. A response is a soft error if
    it has a 2xx status but most responses with the same template have an error status.

    Pages are parsed once, in the scan stage, and only distinct shapes are compared.
    """
    hash_tag_paths = TagPathHasher()
    responses = fetches.select("fetch_id", "status", "html")
    parsed = flat_map_pages(
        responses, lambda html: [(hash_tag_paths(html),)], "items array<bigint>"
    )
    parsed = materialize(
        derive(parsed, shape="unhex(md5(array_join(items, ' ')))"), "shapes"
    )
    pages = materialize(
        parsed.select("fetch_id", "status", "shape").distinct(), "pages"
    )
    shapes = aggregate_by(parsed, ["shape"], node="min(fetch_id)", items="first(items)")
    shapes = materialize(derive(shapes, n_paths="size(items)"), "distinct-shapes")

    clusters = cluster_similar_sets(shapes.select("node", "items"), config).toDF(
        "node", "template_id"
    )
    error_margins = aggregate_by(
        pages, ["shape"], error_lead="sum(IF(status >= 400, 1, -1))"
    )
    shapes = shapes.drop("items").join(clusters, "node").join(error_margins, "shape")
    shapes = materialize(shapes, "families")
    templates = aggregate_by(shapes, ["template_id"], is_error="sum(error_lead) > 0")
    classified_shapes = materialize(
        salted_join(shapes, templates, "template_id"), "templates"
    )
    soft_error = (
        "coalesce(is_error AND status BETWEEN 200 AND 299, false) AS soft_error"
    )
    classified_pages = salted_join(pages, classified_shapes, "shape")
    return classified_pages.selectExpr("fetch_id", "n_paths", "template_id", soft_error)


def drop_soft_errors(fetches: DataFrame, templates: DataFrame) -> DataFrame:
    """Remove soft errors from the fetch log, so each page's latest valid version is current."""
    soft_errors = materialize(
        templates.filter("soft_error").select("fetch_id"), "soft-errors"
    )
    return salted_join(fetches, soft_errors, "fetch_id", "left_anti")

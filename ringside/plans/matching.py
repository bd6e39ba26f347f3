"""Value-based matching: record linkage for scraped fights and schema matching for CSV columns."""

from pyspark.sql import DataFrame

from ringside.functions.sql import literals
from ringside.operators.columns import derive, strip_strings, aggregate_by
from ringside.operators.linkage import LinkageResult, LinkageConfig, link_records
from ringside.operators.schema_matching import (
    assign_columns,
    column_profile,
    find_candidate_columns,
)
from ringside.operators.skew import salted_join
from ringside.plans.wrangle import clean_fights
from ringside.schemas import SIDES, side_columns
from ringside.sources.csv_files import file_cells, header_fields
from ringside.workspace import materialize

_BOUT_COLUMNS = (
    "date",
    "time",
    "location",
    "referee",
    "round",
    "method",
    "time_format",
    "details",
)
# The model assumes independent fields, so exclude nicknames (determined by the names) and the
# other strike statistics (strongly correlated with sig_str).
_FIGHTER_COLUMN_STEMS = ("name", "sig_str", "ctrl", "win_loss", "kd")

# If the date, the names or the statistics are wrong, at least one blocking key is unaffected.
BOUT_LINKAGE_CONFIG = LinkageConfig(
    fields={
        **{column: [column] for column in _BOUT_COLUMNS},
        **{stem: side_columns(stem) for stem in _FIGHTER_COLUMN_STEMS},
    },
    blocks=[
        side_columns("name"),
        ("round", "time", *side_columns("sig_str")),
        ("date", "location", "round", "time"),
        *(("date", f"name_{side}") for side in SIDES),
        *((f"name_{side}", "location", "round") for side in SIDES),
    ],
)

_FIELD_KEY = ["file_id", "column_name"]


def match_scrapes(
    published: DataFrame,
    updates: DataFrame,
    config: LinkageConfig = BOUT_LINKAGE_CONFIG,
) -> LinkageResult:
    """Match each scrape to a published fight without using its link.

    The matches have one row per ``update_id`` with ``matched_link``, ``score`` and ``probability``,
    all null if unmatched. For validation, ``own_link`` holds the scrape's link if that link is
    published. Matching ignores the order of the two fighters.
    """
    published = materialize(published, "published")
    scrapes = materialize(clean_fights(strip_strings(updates)), "scrapes")
    swap_map = {
        f"{stem}_{side}": f"{stem}_{3 - side}"
        for stem in _FIGHTER_COLUMN_STEMS
        for side in SIDES
    }
    swapped = scrapes.toDF(*(swap_map.get(name, name) for name in scrapes.columns))
    lowercase_names = {name: f"lower({name})" for name in side_columns("name")}
    weights, matches = link_records(
        derive(scrapes.unionByName(swapped), id="update_id", **lowercase_names),
        derive(published, id="fight_link", **lowercase_names),
        config,
    )
    published_links = published.selectExpr("fight_link", "fight_link AS own_link")
    scraped_links = scrapes.select("update_id", "fight_link").distinct()
    own_links = salted_join(scraped_links, published_links, "fight_link", "left")
    matches = matches.withColumnsRenamed({"id": "update_id", "match": "matched_link"})
    return LinkageResult(
        weights, own_links.drop("fight_link").join(matches, "update_id", "left")
    )


def match_columns(
    files: DataFrame, reference: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Match the fields of stored CSV chunks to the reference columns and report ambiguities.

    A known name is its own ``matched_column``. Any other field is matched by its values to a column
    missing from its header, or gets null. If several columns fit, the field is ``ambiguous`` and
    the second DataFrame lists its ``candidates``, best first. ``guessed_column`` is the match with
    all names ignored, which shows how reliable value-based matching is. Files with column name
    collisions are excluded.
    """
    fields = header_fields(files)
    fields = materialize(
        fields.join(fields.filter("clashes"), "file_id", "left_anti"), "fields"
    )
    candidates = find_candidate_columns(
        file_cells(files), column_profile(reference), *_FIELD_KEY
    )
    candidates = materialize(candidates, "fits")

    is_known = f"column_name IN ({literals(reference.columns)})"
    existing = fields.selectExpr("file_id", "column_name AS column")
    eligible = candidates.filter(f"NOT {is_known}").join(
        existing, ["file_id", "column"], "left_anti"
    )
    ranked_expr = "sort_array(collect_list(struct(-score, column))).column"
    ambiguous = aggregate_by(eligible, _FIELD_KEY, candidates=ranked_expr).filter(
        "size(candidates) > 1"
    )

    matched = fields.join(ambiguous, _FIELD_KEY, "left")
    for name, candidate_df in (("renamed", eligible), ("guessed_column", candidates)):
        assignments = assign_columns(candidate_df, *_FIELD_KEY).withColumnRenamed(
            "column", name
        )
        matched = matched.join(assignments, _FIELD_KEY, "left")
    matched = materialize(matched, "matches")
    id_columns = ("file_id", "position", "column_name")
    matches = matched.selectExpr(
        *id_columns,
        f"IF({is_known}, column_name, renamed) AS matched_column",
        "candidates IS NOT NULL AS ambiguous",
        "guessed_column",
    )
    return matches, matched.filter("candidates IS NOT NULL").select(
        *id_columns, "candidates"
    )


def with_matched_headers(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Restore the reference names of renamed header fields, skipping ambiguous matches."""
    name_expr = "IF(ambiguous, column_name, coalesce(matched_column, column_name))"
    quoted = """concat('"', replace(name, '"', '""'), '"') AS field"""
    headers = aggregate_by(
        derive(matches, name=name_expr),
        ["file_id"],
        mended=f"array_join(sort_array(collect_list(struct(position, {quoted}))).field, ',')",
        differs="bool_or(name != column_name)",
    )
    headers = materialize(headers.filter("differs").drop("differs"), "headers")
    joined = salted_join(files, headers, "file_id", "left")
    return derive(joined, header="coalesce(mended, header)").drop("mended")

"""Jobs that infer selectors, URL rules, templates, keys and record matches from crawl data.

All jobs are unsupervised. Each writes what it inferred alongside its result for review, and a
rerun overwrites both.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringside.operators.columns import aggregate_by
from ringside.operators.dependencies import column_dependencies
from ringside.operators.extraction import TextField
from ringside.operators.fetches import content_digests, latest_fetch, requested_keys
from ringside.operators.induction import repair_selectors
from ringside.operators.links import link_requests, unseen_links
from ringside.operators.parameters import (
    parameter_groups,
    parameter_rules,
    with_short_keys,
)
from ringside.operators.templates import page_templates
from ringside.plans import layout
from ringside.plans.jobs import load_crawl_tables, quarantine_invalid_records
from ringside.plans.matching import match_columns, match_scrapes, with_matched_headers
from ringside.plans.pages import fetches_of_kind
from ringside.plans.publish import published_fights
from ringside.plans.salvage import salvage_fights
from ringside.plans.wrangle import REQUIRED_COLUMNS, clean_fights, wrangle_fights
from ringside.schemas import CLEAN_FIGHT_COLUMNS, RAW_FIGHT_COLUMNS
from ringside.sources.csv_files import parse_files
from ringside.sources.csv_records import read_contents
from ringside.sources.csv_tables import save_csv
from ringside.sources.tables import load_table, read_table
from ringside.workspace import materialize, save

DESCRIPTIVE_COLUMNS = (
    *("fight_link", "date", "location", "method", "round"),
    *("name_1", "name_2", "stage_name_1", "win_loss_1", "win_loss_2"),
)


def run_repair_selectors(
    spark: SparkSession,
    data_dir: str,
    output: str,
    picks: Mapping[str, TextField] = layout.FIGHT_VALUES,
) -> DataFrame:
    """Repair the fight field selectors and write ``learned_selectors`` and ``recovered_values``."""
    pages = fetches_of_kind(load_table(spark, data_dir, "fetched_pages"), "fight").drop(
        "url"
    )
    repair = repair_selectors(pages, picks, "url_key", choose=latest_fetch)
    save(repair.selectors, f"{output}/learned_selectors")
    return save(repair.values, f"{output}/recovered_values")


def run_parameter_rules(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the per-host URL ``parameter_rules`` and their ``counterexamples``."""
    pages = latest_fetch(content_digests(load_table(spark, data_dir, "fetched_pages")))
    groups = materialize(parameter_groups(pages), "groups")
    save(
        groups.filter("NOT same_content").drop("same_content"),
        f"{output}/counterexamples",
    )
    return save(parameter_rules(groups), f"{output}/parameter_rules")


def run_short_fetch_list(
    spark: SparkSession, data_dir: str, stored: str, output: str
) -> DataFrame:
    """Write a ``fetch_list`` deduplicated using the stored parameter rules.

    URLs that differ only in droppable parameters are duplicates. The earliest discovered URL in
    each group is kept, unless any URL in the group was already requested.
    """
    rules = spark.read.parquet(f"{stored}/parameter_rules")
    requested = materialize(
        requested_keys(read_table(spark, data_dir, "fetched_pages")), "keys"
    )
    links = link_requests(load_table(spark, data_dir, "found_links"))
    candidates = aggregate_by(
        with_short_keys(materialize(unseen_links(links, requested), "unseen"), rules),
        ["short_key"],
        url_key="min(struct(first_found_at, url_key)).url_key",
        n_links="sum(n_links)",
        first_found_at="min(first_found_at)",
    )
    requested_short_keys = (
        with_short_keys(requested, rules).select("short_key").distinct()
    )
    fetch_list = candidates.join(requested_short_keys, "short_key", "left_anti").drop(
        "short_key"
    )
    return save(fetch_list, f"{output}/fetch_list")


def run_page_templates(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``page_templates``: each response's template and whether it is a soft error page."""
    templates = page_templates(load_table(spark, data_dir, "fetched_pages"))
    return save(templates, f"{output}/page_templates")


def run_salvage_fights(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Harvest and clean fights, recovering from soft error pages and layout changes.

    Writes ``wrangled_fight_details`` (CSV), which lists the ``repaired`` fields, and ``rejects``.
    """
    fights, rejects = salvage_fights(*load_crawl_tables(spark, data_dir))
    save(rejects, f"{output}/rejects")
    cleaned = clean_fights(fights).select(*CLEAN_FIGHT_COLUMNS, "repaired")
    return save_csv(cleaned, f"{output}/wrangled_fight_details")


def run_column_dependencies(
    spark: SparkSession,
    data_dir: str,
    output: str,
    columns: Sequence[str] = DESCRIPTIVE_COLUMNS,
    max_share: float = 0.02,
) -> DataFrame:
    """Write ``column_dependencies``: approximate dependencies and keys in the cleaned fights."""
    fights = wrangle_fights(load_table(spark, data_dir, "raw_fights"))
    return save(
        column_dependencies(fights, columns, max_share), f"{output}/column_dependencies"
    )


def run_match_scrapes(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Link later scrapes to published bouts and write ``scrape_matches`` and ``match_weights``."""
    published = published_fights(load_table(spark, data_dir, "raw_fights"))
    linkage = match_scrapes(published, load_table(spark, data_dir, "fight_updates"))
    save(linkage.weights, f"{output}/match_weights")
    return save(linkage.matches, f"{output}/scrape_matches")


def run_match_columns(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Match ``csv_files`` columns by value; write ``column_matches`` and ``ambiguous_columns``."""
    return _match_archive(spark, data_dir, output)[1]


def run_wrangle_matched_files(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Clean ``csv_files`` with their renamed columns put right, into ``wrangled_fight_details``.

    The tables of the column matching are written too, and what is still unfit to ``set_aside``.
    """
    files = with_matched_headers(*_match_archive(spark, data_dir, output))
    records = quarantine_invalid_records(
        parse_files(files, RAW_FIGHT_COLUMNS, REQUIRED_COLUMNS), output
    )
    return save_csv(
        wrangle_fights(records.drop("file_id")), f"{output}/wrangled_fight_details"
    )


def _match_archive(
    spark: SparkSession, data_dir: str, output: str
) -> tuple[DataFrame, DataFrame]:
    files = materialize(
        read_contents(load_table(spark, data_dir, "csv_files")), "files"
    )
    matches, ambiguous = match_columns(files, load_table(spark, data_dir, "raw_fights"))
    save(ambiguous, f"{output}/ambiguous_columns")
    return files, save(matches, f"{output}/column_matches")

"""Entry points for scheduled batch jobs. Each reads input paths and writes to an output directory.

``data_dir`` contains the input tables. A rerun overwrites the output unless the job is documented
to append or merge. Each job returns its main result.
"""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringside.analytics.quality import validate_fights
from ringside.functions.sql import literals
from ringside.operators.columns import ColumnError, derive, nullify_tokens
from ringside.operators.fetches import current_pages, link_freshness, requested_keys
from ringside.operators.links import filter_valid_urls, link_requests, unseen_links
from ringside.operators.profiling import profile_table
from ringside.operators.sketches import drop_probable_members, save_bloom_filter
from ringside.operators.versions import latest
from ringside.plans import layout
from ringside.plans.crawl import plan_next_crawl
from ringside.plans.feed import build_update_feed
from ringside.plans.fighters import harvest_fighters
from ringside.plans.harvest import (
    EVENT,
    harvest,
    listing_requests,
    parse_new_files,
    walk,
)
from ringside.plans.master import consolidate, union_sources
from ringside.plans.publish import (
    FightStore,
    publish,
    published_fights,
    read_by_year,
    split_for_publishing,
    updated_fights,
)
from ringside.plans.replay import replay_crawl
from ringside.plans.wrangle import REQUIRED_COLUMNS, clean_fights, wrangle_fights
from ringside.schemas import (
    CLEAN_FIGHT_COLUMNS,
    HARVESTED_COLUMNS,
    RAW_FIGHT_COLUMNS,
    text_schema,
)
from ringside.sources.change_log import ChangeLog
from ringside.sources.csv_files import (
    accepted_column_names,
    parse_files,
    set_aside,
    valid_records,
)
from ringside.sources.csv_records import read_contents, read_folder
from ringside.sources.csv_tables import save_csv, write_csv
from ringside.sources.tables import load_table, read_raw, read_table, table_path
from ringside.workspace import materialize, save


def run_harvest(
    spark: SparkSession, data_dir: str, output: str, all_values: bool = False
) -> DataFrame:
    """Harvest the stored pages into ``event_links`` and ``fight_details`` (CSV) and ``rejects``.

    Fights have 21 columns by default, or the 29 required for cleaning if ``all_values`` is set.
    """
    fields = layout.CLEANER_VALUES if all_values else layout.FIGHT_VALUES
    result = harvest(*load_crawl_tables(spark, data_dir), fields).stored()
    write_csv(result.event_links(), f"{output}/event_links")
    write_csv(result.fights(), f"{output}/fight_details")
    save(result.rejects(), f"{output}/rejects")
    return result.fights()


def run_incremental_harvest(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Append the fights from unseen events to ``fights`` and return the appended rows.

    An event is seen if it is in ``raw_event_links`` or a previous run added it to ``seen_events``.
    Fights are committed before their events and existing fights are never appended again, so a run
    interrupted at any point is safe to retry. Only new fetch log files are parsed.
    """
    fight_log = _added_fights(spark, output)
    event_log = ChangeLog(spark, f"{output}/seen_events", "url_key string")
    archived = filter_valid_urls(
        read_table(spark, data_dir, "raw_event_links"), "event_link"
    ).select("url_key")
    seen = archived.union(event_log.read()).distinct()

    seeds = listing_requests(read_table(spark, data_dir, "crawl_starts"))
    lookup = parse_new_files(read_table(spark, data_dir, "fetched_pages"), output)
    result = walk(seeds, lookup, skip_events=seen).stored()
    added = fight_log.commit(
        result.keyed_fights().join(fight_log.read(), "url_key", "left_anti")
    )
    event_log.commit(
        result.accepted(EVENT).select("url_key").join(seen, "url_key", "left_anti")
    )
    return added.drop("url_key")


def read_incremental_harvest(spark: SparkSession, output: str) -> DataFrame:
    """Read all fights appended by ``run_incremental_harvest``."""
    return _added_fights(spark, output).read().drop("url_key")


def _added_fights(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{output}/fights", text_schema(("url_key", *HARVESTED_COLUMNS))
    )


def run_pages_to_clean_fights(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Harvest and clean in one job, writing both ``wrangled_*`` CSV tables and ``rejects``."""
    result = harvest(
        *load_crawl_tables(spark, data_dir), layout.CLEANER_VALUES
    ).stored()
    write_csv(nullify_tokens(result.event_links()), f"{output}/wrangled_event_links")
    save(result.rejects(), f"{output}/rejects")
    # Harvested rows are already unique per link, so skip the deduplication shuffle.
    return save_csv(clean_fights(result.fights()), f"{output}/wrangled_fight_details")


def run_replay_crawl(
    spark: SparkSession,
    data_dir: str,
    output: str,
    encode_keys: bool = True,
    follow_redirects: bool = True,
    all_date_forms: bool = True,
) -> DataFrame:
    """Harvest as a live crawl would, into ``wrangled_fight_details`` (CSV) and ``rejects``."""
    options = (encode_keys, follow_redirects, all_date_forms)
    fights, rejects = replay_crawl(*load_crawl_tables(spark, data_dir), *options)
    save(rejects, f"{output}/rejects")
    return save_csv(fights, f"{output}/wrangled_fight_details")


def run_update_feed(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Convert the fetch log into a ``fight_updates`` table for the upsert job.

    Fight page fetches that are incomplete or have no matching event are written to ``set_aside``.
    """
    feed, rejects = build_update_feed(load_table(spark, data_dir, "fetched_pages"))
    save(rejects, f"{output}/set_aside")
    return save(feed, table_path(output, "fight_updates"))


def run_wrangle_harvest(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Clean the two CSV tables that ``run_harvest`` wrote to ``folder`` with ``all_values`` set."""
    run_wrangle_event_links(spark, f"{folder}/event_links", output, "csv")
    return run_wrangle_fights(spark, f"{folder}/fight_details", output, "csv")


def run_wrangle_fights(
    spark: SparkSession,
    source: str,
    output: str,
    fmt: str = "parquet",
    allow_lacking: bool = False,
    extra_columns: bool = False,
) -> DataFrame:
    """Clean a raw fight table into ``wrangled_fight_details`` (CSV), and profile the input."""
    raw = read_raw(spark, source, fmt)
    cleaned = wrangle_fights(raw, allow_lacking, extra_columns)
    write_csv(profile_table(nullify_tokens(raw)), f"{output}/fight_details_profile")
    return save_csv(cleaned, f"{output}/wrangled_fight_details")


def run_wrangle_event_links(
    spark: SparkSession, source: str, output: str, fmt: str = "parquet"
) -> DataFrame:
    """Write every row of a raw link table to ``wrangled_event_links`` (CSV), and profile it."""
    links = nullify_tokens(read_raw(spark, source, fmt))
    write_csv(profile_table(links), f"{output}/event_links_profile")
    return save_csv(links, f"{output}/wrangled_event_links")


def run_read_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read scraper CSVs into one table of strings, quarantining invalid data in ``set_aside``."""
    return quarantine_invalid_records(
        parse_files(read_folder(spark, folder), RAW_FIGHT_COLUMNS), output
    )


def run_wrangle_files(
    spark: SparkSession,
    folder: str,
    output: str,
    extra_columns: bool = False,
    max_extra_columns: int | None = None,
) -> DataFrame:
    """Clean a folder of scraper CSV files into ``wrangled_fight_details`` and ``set_aside``.

    With ``extra_columns``, every further column that an accepted file has is carried along. To
    guard against runaway headers, a folder with more than ``max_extra_columns`` can be refused.
    """
    files = read_folder(spark, folder)
    extra_names = _extra_column_names(files, max_extra_columns) if extra_columns else []
    # Use aliases until rejects are split off, as an extra column could collide with a report column.
    aliases = {
        name: f"_{i}" for i, name in enumerate([*RAW_FIGHT_COLUMNS, *extra_names])
    }
    records = quarantine_invalid_records(
        parse_files(files, aliases, REQUIRED_COLUMNS), output
    ).drop("file_path")
    cleaned = wrangle_fights(records.toDF(*aliases), extra_columns=extra_columns)
    return save_csv(cleaned, f"{output}/wrangled_fight_details")


def _extra_column_names(files: DataFrame, limit: int | None) -> list[str]:
    known = literals(["", *CLEAN_FIGHT_COLUMNS])
    extras = accepted_column_names(files, REQUIRED_COLUMNS).filter(
        f"column_name NOT IN ({known})"
    )
    names = sorted(
        name
        for (name,) in (extras.collect() if limit is None else extras.head(limit + 1))
    )
    if limit is not None and len(names) > limit:
        raise ColumnError(f"The files have over {limit} extra columns, like", names[:5])
    return names


def quarantine_invalid_records(parsed: DataFrame, output: str) -> DataFrame:
    """Write files and records rejected by ``parse_files`` to ``set_aside``; return valid rows."""
    parsed = materialize(parsed, "records")
    save(set_aside(parsed), f"{output}/set_aside")
    return valid_records(parsed)


def run_publish(
    spark: SparkSession, data_dir: str, output: str, years: Collection[int | None] = ()
) -> DataFrame:
    """Publish typed ``fights`` partitioned by year, and write rejected rows to ``quarantine``."""
    publish(load_table(spark, data_dir, "raw_fights"), output, years)
    return read_by_year(spark, f"{output}/fights")


def run_upsert(
    spark: SparkSession, data_dir: str, output: str, cuts: Sequence[datetime] = ()
) -> DataFrame:
    """Upsert ``fight_updates`` into the fight store.

    The store is initialized from the table published in ``output``, falling back to ``raw_fights``.
    ``cuts`` are cutoff timestamps that split a large feed into batches, which are merged in order.
    """
    store = FightStore(spark, output)
    if not store.is_started():
        store.add(published_fights(load_table(spark, data_dir, "raw_fights")))
    updates = read_table(spark, data_dir, "fight_updates")
    for cutoff in sorted(cuts):
        is_before_cutoff = f"scraped_at < TIMESTAMP_NTZ '{cutoff}'"
        store.merge(updates.filter(is_before_cutoff))
        updates = updates.filter(f"NOT {is_before_cutoff}")
    store.merge(updates)
    return store.read()


def run_backfill(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Insert the ``backfill_fights`` whose links are not yet in the fight store."""
    store = FightStore(spark, output)
    if not store.is_started():
        store.add(published_fights(load_table(spark, data_dir, "raw_fights")))
    store.add(published_fights(load_table(spark, data_dir, "backfill_fights")))
    return store.read()


def run_consolidate(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Build ``master_fights`` from pages, the updated archive, CSV files and the backfill.

    Sources take precedence in that order. Duplicate links to the same bout are written to
    ``merged_links``, and rows that cannot be resolved within their source to ``quarantine``.
    """
    files = read_contents(load_table(spark, data_dir, "csv_files"))
    records = valid_records(parse_files(files, RAW_FIGHT_COLUMNS, REQUIRED_COLUMNS))
    raw_sources = {
        "archive": load_table(spark, data_dir, "raw_fights"),
        "files": records.drop("file_id"),
        "backfill": load_table(spark, data_dir, "backfill_fights"),
    }
    harvested = harvest(
        *load_crawl_tables(spark, data_dir), layout.CLEANER_VALUES
    ).keyed_fights()
    # Deduplicate: URLs that differ only by whitespace before a fragment normalize to the same link.
    harvested = latest(harvested, ["fight_link"], ["url_key"]).drop("url_key")
    sources = {"pages": clean_fights(harvested)}
    quarantined = {}
    for name, df in raw_sources.items():
        sources[name], quarantined[name] = split_for_publishing(df)
    updates = load_table(spark, data_dir, "fight_updates")
    master, merged = consolidate(
        sources | {"archive": updated_fights(sources["archive"], updates)}
    )
    save(union_sources(quarantined).drop("precedence"), f"{output}/quarantine")
    save(merged, f"{output}/merged_links")
    return save(master, f"{output}/master_fights")


def run_harvest_fighters(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``fighters``, keyed by profile URL, and the ``missing_fights`` their profiles list."""
    fighters, missing_fights = harvest_fighters(
        load_table(spark, data_dir, "fetched_pages")
    )
    save(missing_fights, f"{output}/missing_fights")
    return save(fighters, f"{output}/fighters")


def run_validate(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run consistency checks on the published fights and write the failures to ``violations``."""
    fights = published_fights(load_table(spark, data_dir, "raw_fights"))
    return save(validate_fights(fights), f"{output}/violations")


def run_snapshot(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``current_pages``: the latest usable page per URL in the fetch log."""
    pages = current_pages(read_table(spark, data_dir, "fetched_pages"))
    pages = derive(pages, kind=layout.page_kind("url_key")).select(
        "url_key", "kind", "fetch_id", "url", "fetched_at", "n_fetches", "html"
    )
    return save(pages, f"{output}/current_pages")


def run_fetch_list(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``fetch_list``: the URLs that are linked but were never requested."""
    links = link_requests(load_table(spark, data_dir, "found_links"))
    requested = requested_keys(read_table(spark, data_dir, "fetched_pages"))
    return save(unseen_links(links, requested), f"{output}/fetch_list")


def run_link_freshness(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``link_freshness``: each link with the previous and next fetch of its target."""
    links = link_requests(load_table(spark, data_dir, "found_links"))
    fetches = read_table(spark, data_dir, "fetched_pages")
    return save(link_freshness(links, fetches), f"{output}/link_freshness")


def run_fetch_summary(spark: SparkSession, data_dir: str, output: str) -> None:
    """Build or refresh ``fetched_filter``, a Bloom filter of all URLs requested so far."""
    requested = filter_valid_urls(read_table(spark, data_dir, "fetched_pages"))
    save_bloom_filter(requested, "url_key", f"{output}/fetched_filter")


def run_screen_links(
    spark: SparkSession, data_dir: str, stored: str, output: str
) -> DataFrame:
    """Write ``screened_links``: the linked URLs that are not in the stored Bloom filter.

    The fetch log is not read. About 0.1% of new URLs are dropped as false positives.
    """
    links = link_requests(load_table(spark, data_dir, "found_links"))
    new_links = drop_probable_members(links, "url_key", f"{stored}/fetched_filter")
    return save(new_links, f"{output}/screened_links")


def run_next_crawl(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write ``crawl_queues``: an ordered fetch queue per host for the next crawl."""
    links = load_table(spark, data_dir, "found_links")
    return save(
        plan_next_crawl(*load_crawl_tables(spark, data_dir), links),
        f"{output}/crawl_queues",
    )


def load_crawl_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the crawl seed table and the fetch log."""
    return read_table(spark, data_dir, "crawl_starts"), load_table(
        spark, data_dir, "fetched_pages"
    )

"""Run a job from the command line: ``python -m ringside JOB INPUT OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ringside.operators.columns import ColumnError
from ringside.plans import analyses, jobs
from ringside.plans import discovery as discovery_jobs
from ringside.plans.publish import RepublishError
from ringside.queries import (
    analytics,
    cleaning,
    discovery,
    harvest,
    links,
    pages,
    streams,
)
from ringside.session import build_session
from ringside.sources.csv_tables import write_csv
from ringside.streaming import jobs as stream_jobs

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (harvest, pages, links, cleaning, analytics, discovery, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str, fmt: str = "parquet"
):
    """Write the result of a named query."""
    result_df = QUERIES[name](spark, data_dir)
    if fmt == "csv":
        write_csv(result_df, f"{output}/{name}")
    else:
        result_df.write.parquet(f"{output}/{name}", mode="overwrite")


JOBS: dict[str, Callable] = {
    "harvest": jobs.run_harvest,
    "incremental-harvest": jobs.run_incremental_harvest,
    "harvest-fighters": jobs.run_harvest_fighters,
    "pages-to-clean-fights": jobs.run_pages_to_clean_fights,
    "replay-crawl": jobs.run_replay_crawl,
    "update-feed": jobs.run_update_feed,
    "wrangle-harvest": jobs.run_wrangle_harvest,
    "wrangle-fights": jobs.run_wrangle_fights,
    "wrangle-event-links": jobs.run_wrangle_event_links,
    "wrangle-files": jobs.run_wrangle_files,
    "publish": jobs.run_publish,
    "upsert": jobs.run_upsert,
    "backfill": jobs.run_backfill,
    "consolidate": jobs.run_consolidate,
    "analyze": analyses.run_analysis,
    "identities": analyses.run_identities,
    "correction-impact": analyses.run_correction_impact,
    "validate": jobs.run_validate,
    "snapshot": jobs.run_snapshot,
    "fetch-list": jobs.run_fetch_list,
    "link-freshness": jobs.run_link_freshness,
    "fetch-summary": jobs.run_fetch_summary,
    "screen-links": jobs.run_screen_links,
    "next-crawl": jobs.run_next_crawl,
    "repair-selectors": discovery_jobs.run_repair_selectors,
    "parameter-rules": discovery_jobs.run_parameter_rules,
    "short-fetch-list": discovery_jobs.run_short_fetch_list,
    "page-templates": discovery_jobs.run_page_templates,
    "salvage-fights": discovery_jobs.run_salvage_fights,
    "column-dependencies": discovery_jobs.run_column_dependencies,
    "match-scrapes": discovery_jobs.run_match_scrapes,
    "match-columns": discovery_jobs.run_match_columns,
    "wrangle-matched-files": discovery_jobs.run_wrangle_matched_files,
    "stream-harvest": stream_jobs.run_harvest,
    "stream-scrape-log": stream_jobs.run_scrape_log,
    "stream-repaired-log": stream_jobs.run_repaired_log,
    "stream-request-queue": stream_jobs.run_request_queue,
    "stream-frontier": stream_jobs.run_frontier,
    "stream-fetch-health": stream_jobs.run_fetch_health,
    "stream-fetch-delays": stream_jobs.run_fetch_delays,
    "stream-file-cleaner": stream_jobs.run_file_cleaner,
    "stream-fighter-records": stream_jobs.run_fighter_records,
    "query": run_query,
}


def year(text: str) -> int | None:
    """Parse a year argument, returning None for ``undated``."""
    return None if text == "undated" else int(text)


def _default_true_flag(help_text: str) -> dict:
    return {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": help_text,
    }


# Maps each job parameter to its argparse argument name and options.
_ARGUMENTS = {
    "name": (
        "name",
        {"choices": QUERIES, "metavar": "name", "help": ", ".join(QUERIES)},
    ),
    "analysis": (
        "analysis",
        {
            "choices": analyses.ANALYSES,
            "metavar": "analysis",
            "help": ", ".join(analyses.ANALYSES),
        },
    ),
    "data_dir": ("data_dir", {"help": "folder that holds the input tables"}),
    "source": ("source", {"help": "path of the raw table"}),
    "folder": ("folder", {"help": "folder of raw CSV files"}),
    "stored": ("stored", {"help": "output folder of the job that this one builds on"}),
    "output": ("output", {"help": "folder under which the results are written"}),
    "fmt": (
        "--format",
        {"dest": "fmt", "choices": ("parquet", "csv"), "default": "parquet"},
    ),
    "allow_lacking": (
        "--allow-lacking",
        {
            "action": "store_true",
            "help": "skip the derived columns whose inputs are lacking",
        },
    ),
    "all_values": (
        "--all-values",
        {
            "action": "store_true",
            "help": "also harvest strikes by target and control times",
        },
    ),
    "extra_columns": (
        "--extra-columns",
        {
            "action": "store_true",
            "help": "keep further columns, and type and fill numeric ones",
        },
    ),
    "max_extra_columns": (
        "--max-extra-columns",
        {
            "type": int,
            "help": "refuse a folder that has more further columns than this",
        },
    ),
    "encode_keys": (
        "--encode-keys",
        _default_true_flag("match plain and percent-encoded addresses"),
    ),
    "follow_redirects": (
        "--follow-redirects",
        _default_true_flag("follow the stored redirects"),
    ),
    "all_date_forms": (
        "--all-date-forms",
        _default_true_flag("also read short and ISO dates"),
    ),
    "columns": (
        "--columns",
        {"nargs": "+", "default": argparse.SUPPRESS, "help": "the columns to examine"},
    ),
    "max_share": (
        "--max-share",
        {
            "type": float,
            "default": argparse.SUPPRESS,
            "help": "the share of rows that may deviate",
        },
    ),
    "years": (
        "--years",
        {
            "type": year,
            "nargs": "+",
            "default": (),
            "help": "replace only these, or 'undated'",
        },
    ),
}
_TRIGGER_OPTIONS = {
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(prog="ringside")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in _ARGUMENTS:
                flag, options = _ARGUMENTS[parameter]
                subparser.add_argument(flag, **options)
            elif parameter == "pace":
                for flag, options in _TRIGGER_OPTIONS.items():
                    subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    if "every" in args:
        args["pace"] = stream_jobs.Pace(*map(args.pop, stream_jobs.Pace._fields))
    try:
        job(build_session(f"ringside {job.__name__}"), **args)
    except (ColumnError, RepublishError) as error:
        raise SystemExit(f"ringside: {error}") from error

"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re
from pathlib import Path

import pytest

from ringside import workspace
from ringside.operators.fetches import latest_fetch, requested_keys, usable_fetches
from ringside.plans import pages
from ringside.plans.harvest import digest_pages
from ringside.plans.publish import published_fights
from ringside.plans.wrangle import wrangle_fights
from ringside.queries import analytics
from ringside.sources.tables import read_table
from tests.helpers import get_physical_plan


@pytest.fixture
def fetches(spark, data_dir):
    return read_table(spark, data_dir, "fetched_pages")


@pytest.fixture
def raw(spark, data_dir):
    return read_table(spark, data_dir, "raw_fights")


@pytest.mark.parametrize(
    "job",
    [
        lambda fetches_df: latest_fetch(digest_pages(usable_fetches(fetches_df))),
        pages.fight_results,
        pages.fight_links,
        pages.round_strikes,
        pages.scorecards,
        pages.selector_drift,
    ],
)
def test_html_is_parsed_once_and_never_shuffled(fetches, job):
    downstream_plan, upstream_plan = get_physical_plan(job(fetches)).split(
        "ArrowEvalPython"
    )
    assert "html#" not in downstream_plan and "Exchange" not in upstream_plan
    assert "PushedFilters: [IsNotNull(status)" in upstream_plan


def test_skipped_fights_scans_html_column_once(fetches, written_plans):
    plans = get_physical_plan(pages.skipped_fights(fetches)) + "".join(written_plans)
    assert len(re.findall(r"FileScan parquet \[[^]]*html#", plans)) == 1


def test_requested_keys_reads_only_url_column(fetches):
    assert "ReadSchema: struct<url:string>" in get_physical_plan(
        requested_keys(fetches)
    )


def test_wrangle_fights_uses_one_shuffle_and_no_python_udfs(raw):
    plan = get_physical_plan(wrangle_fights(raw))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_published_fights_prunes_columns_before_shuffle(raw):
    plan = get_physical_plan(published_fights(raw).select("referee"))
    assert re.findall(r"partial_first\((\w+)", plan) == ["referee"]


def test_top_performances_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(analytics.top_performances(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(spark.sql("SELECT 1"), "test").inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in file_path


def test_scratch_scope_removes_only_its_own_temp_dirs(spark):
    def make_temp_dir():
        return Path(workspace.create_temp_dir(spark, "test").removeprefix("file:"))

    existing_dir = make_temp_dir()
    with workspace.scratch_scope(spark):
        scoped_dir = make_temp_dir()
        assert scoped_dir.exists()
    assert existing_dir.exists() and not scoped_dir.exists()

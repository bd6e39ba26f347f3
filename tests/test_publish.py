from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ringside import workspace
from ringside.operators.columns import derive, aggregate_by
from ringside.plans import jobs
from ringside.plans.publish import (
    FightStore,
    RepublishError,
    published_fights,
    read_by_year,
)
from ringside.sources.change_log import ChangeLog
from tests import plain
from tests.helpers import assert_rows_equal, append_input_tables, create_input_df
from tests.samples import make_fight, make_edge_case_fights, update


def test_every_cleaned_row_is_published_or_quarantined(spark, tmp_path, as_if_large):
    raw = make_edge_case_fights() + [
        make_fight(link, kd_1=str(n)) for n in range(50) for link in ("hot", "")
    ]
    published = jobs.run_publish(
        spark, append_input_tables(spark, tmp_path, raw_fights=raw), str(tmp_path)
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert {row.fight_link for row in quarantine.collect()} == {
        None,
        "hot",
        "odd/shifted",
    }
    stripped = [
        {name: text and text.strip() for name, text in row.items()} for row in raw
    ]
    assert_rows_equal(
        published.unionByName(quarantine).drop("fight_year"),
        plain.clean_and_deduplicate(stripped),
    )


def test_republish_overwrites_only_selected_year_partitions(spark, tmp_path):
    def make_fights(*years):
        return [
            make_fight(f"{year}/{len(years)}", date=f"May 1, {year}") for year in years
        ]

    output_dir = str(tmp_path / "out")
    initial_dir = append_input_tables(
        spark, tmp_path / "a", raw_fights=make_fights(2020, 2021, 2022, "?")
    )
    jobs.run_publish(spark, initial_dir, output_dir)
    original_files = set(Path(output_dir, "fights/fight_year=2020").iterdir())
    updated_dir = append_input_tables(
        spark, tmp_path / "b", raw_fights=make_fights(2020, 2021, "?")
    )
    published = jobs.run_publish(
        spark, updated_dir, output_dir, years=[2021, 2022, None]
    )
    expected = [("2020/4", 2020), ("2021/3", 2021), ("?/3", None)]
    assert_rows_equal(published.select("fight_link", "fight_year"), expected)
    assert set(Path(output_dir, "fights/fight_year=2020").iterdir()) == original_files


def test_republish_preserves_other_quarantine_partitions_and_prevents_duplicates(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    conflicting = [
        make_fight("disputed", date="May 1, 2019", kd_1=count) for count in "01"
    ]
    initial_dir = append_input_tables(
        spark,
        tmp_path / "a",
        raw_fights=[*conflicting, make_fight("f", date="May 1, 2020")],
    )
    jobs.run_publish(spark, initial_dir, output_dir)
    corrected_dir = append_input_tables(
        spark, tmp_path / "b", raw_fights=[make_fight("f", date="May 1, 2021")]
    )
    with pytest.raises(RepublishError, match="also republish 2020"):
        jobs.run_publish(spark, corrected_dir, output_dir, years=[2021])
    assert_rows_equal(
        read_by_year(spark, f"{output_dir}/fights").select("fight_year"), [(2020,)]
    )
    published = jobs.run_publish(spark, corrected_dir, output_dir, years=[2020, 2021])
    assert_rows_equal(published.select("fight_link", "fight_year"), [("f", 2021)])
    assert_rows_equal(
        read_by_year(spark, f"{output_dir}/quarantine").select("kd_1"), [(0,), (1,)]
    )


def test_publish_and_upsert_share_an_output_directory(spark, tmp_path):
    def write_archive(name: str, details: str) -> str:
        fights = [
            make_fight(str(year), date=f"May 1, {year}", details=details)
            for year in (2020, 2021)
        ]
        updates = [
            update(n, 0, link, details="scraped")
            for n, link in enumerate(("2020", "new"))
        ]
        return append_input_tables(
            spark, tmp_path / name, raw_fights=fights, fight_updates=updates
        )

    output_dir = str(tmp_path / "out")
    jobs.run_publish(spark, write_archive("first", "first"), output_dir)
    merged = jobs.run_upsert(spark, write_archive("other", "not published"), output_dir)
    upserted_rows = [("2020", "scraped"), ("new", "scraped")]
    assert_rows_equal(
        merged["fight_link", "details"], [*upserted_rows, ("2021", "first")]
    )
    for details, years in (("one year", [2021]), ("all years", [])):
        assert (
            jobs.run_publish(
                spark, write_archive(details, details), output_dir, years
            ).count()
            == 2
        )
        merged = FightStore(spark, output_dir).read()
        assert_rows_equal(
            merged["fight_link", "details"], [*upserted_rows, ("2021", details)]
        )


def test_publish_never_overwrites_merged_batches(spark, tmp_path):
    ChangeLog(spark, f"{tmp_path}/fights", "id long").commit(spark.range(1))
    with pytest.raises(RepublishError, match="merged batches"):
        jobs.run_publish(
            spark,
            append_input_tables(spark, tmp_path, raw_fights=[make_fight()]),
            str(tmp_path),
        )


def test_merge_handles_out_of_order_replayed_and_failed_batches(spark, tmp_path):
    store = FightStore(spark, str(tmp_path))
    store.add(
        published_fights(
            create_input_df(spark, "raw_fights", [make_fight("a"), make_fight("b")])
        )
    )
    newer = create_input_df(
        spark, "fight_updates", [update(2, 5, "a", details=None), update(3, 0, "NA")]
    )
    older = create_input_df(
        spark,
        "fight_updates",
        [update(9, 1, "a"), update(1, 5, "a"), update(4, 0, "c")],
    )
    for batch in (newer, older, newer):
        store.merge(batch)
    with pytest.raises(SparkRuntimeException):
        store.merge(
            derive(older, update_id="update_id + 10", time="string(raise_error(time))")
        )
    expected = [("a", None, 2), ("b", "Punch", None), ("c", "Punch", 4)]
    assert_rows_equal(
        store.read().select("fight_link", "details", "update_id"), expected
    )
    assert_rows_equal(store.unlinked().select("update_id"), [(3,)])


def make_sum_changelog(spark, path, max_folders: int = 2) -> ChangeLog:
    def sum_by_key(df):
        return aggregate_by(df, ["k"], n="sum(n)")

    return ChangeLog(spark, str(path), "k long, n long", sum_by_key, "k", max_folders)


def test_change_log_compacts_without_changing_the_table(spark, tmp_path):
    log = make_sum_changelog(spark, tmp_path)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3):
        log.commit(
            spark.sql(f"SELECT explode(array(1L, 2L)) AS k, {10**batch_id}L AS n"),
            batch_id,
        )
    assert_rows_equal(log.read(), [(1, 1111), (2, 1111)])
    assert_rows_equal(log.look_up(spark.sql("SELECT 2 AS k"), before=3), [(2, 111)])
    batch_dirs = {Path(file).parent.name for file in log.read().inputFiles()}
    assert batch_dirs == {"batches-0-2", "batches-3-3"}


def test_change_log_bounds_directory_count_without_rewriting_large_batch(
    spark, tmp_path, settings
):
    log = make_sum_changelog(spark, tmp_path, max_folders=3)
    single_row_df = spark.sql("SELECT 7L AS k, 1L AS n")
    large_batch_files = set(
        log.commit(spark.range(400_000).selectExpr("id AS k", "1L AS n")).inputFiles()
    )
    for _ in range(10):
        log.commit(single_row_df)
        assert len(list(tmp_path.iterdir())) <= 2 * 3
    assert large_batch_files < set(log.read().inputFiles())
    assert_rows_equal(log.read().selectExpr("count(*)", "sum(n)"), [(400_000, 400_010)])

    settings("spark.sql.adaptive.enabled", "false")
    result = log.look_up(single_row_df)
    assert_rows_equal(result, [(7, 11)])
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 400_000 / 8


def test_large_lookup_scan_stays_bounded_as_other_zones_grow(spark, tmp_path, settings):
    settings("spark.sql.adaptive.enabled", "false")
    for n_rows in (100_000, 1_000_000):
        log = ChangeLog(
            spark, f"{tmp_path}/{n_rows}", "id long", key="id", zone="id DIV 25000"
        )
        log.commit(spark.range(n_rows))
        result = log.look_up(spark.range(20_000))
        assert len(result.collect()) == 20_000
        scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 60_000


def test_change_log_does_not_delete_directories_from_other_runs(
    spark, tmp_path, monkeypatch
):
    log = make_sum_changelog(spark, tmp_path)
    log.commit(spark.sql("SELECT 7L AS k, 1L AS n"))
    monkeypatch.setattr(workspace, "_written_by_this_run", set())
    for _ in range(4):
        log.commit(spark.sql("SELECT 7L AS k, 1L AS n"))
    assert f"{tmp_path}/batches-0-0" in log.superseded()
    assert not (tmp_path / "batches-1-1").exists()
    assert_rows_equal(log.read(), [(7, 5)])

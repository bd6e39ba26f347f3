import pytest

from ringside import cli
from ringside.plans.analyses import run_identities
from ringside.schemas import CLEAN_FIGHT_COLUMNS
from ringside.sources.csv_tables import read_csv
from tests import samples
from tests.helpers import assert_rows_equal, append_input_tables
from tests.samples import make_fetch, make_fight


def test_wrangling_default_harvest_csv_requires_allow_lacking(spark, tmp_path):
    input_dir = append_input_tables(
        spark,
        tmp_path,
        crawl_starts=[samples.start()],
        fetched_pages=samples.make_edge_case_fetches(),
    )
    cli.main(["harvest", input_dir, f"{tmp_path}/raw"])

    wrangle_args = [
        "wrangle-fights",
        f"{tmp_path}/raw/fight_details",
        f"{tmp_path}/out",
        "--format=csv",
    ]
    with pytest.raises(SystemExit, match="lacks needed columns: sig_head_1"):
        cli.main(wrangle_args)
    cli.main([*wrangle_args, "--allow-lacking"])
    cleaned_rows = read_csv(spark, f"{tmp_path}/out/wrangled_fight_details").collect()
    assert {(row.date, row.referee) for row in cleaned_rows} == {
        ("2024-03-02", "Ref One"),
        (None, "Unknown"),
    }


def test_wrangling_all_values_harvest_produces_full_schema(spark, tmp_path):
    input_dir = append_input_tables(
        spark,
        tmp_path,
        crawl_starts=[samples.start()],
        fetched_pages=samples.make_edge_case_fetches(),
    )
    cli.main(["harvest", input_dir, f"{tmp_path}/raw", "--all-values"])
    cli.main(["wrangle-harvest", f"{tmp_path}/raw", f"{tmp_path}/out"])
    cleaned_df = read_csv(spark, f"{tmp_path}/out/wrangled_fight_details")
    assert tuple(cleaned_df.columns) == CLEAN_FIGHT_COLUMNS
    assert_rows_equal(
        cleaned_df.select("total_sig_strikes_1", "ctrl_2_seconds").distinct(),
        [("18", "480")],
    )


def test_analyses_reflect_upserts_and_ids_are_stable_after_backfill(spark, tmp_path):
    input_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    correction = samples.update(1, 0, win_loss_1="L", win_loss_2="W")
    backfill_fight = make_fight("debut", date="May 1, 2023", name_2="Cy Cedar")
    append_input_tables(
        spark,
        input_dir,
        raw_fights=[make_fight()],
        fight_updates=[correction],
        backfill_fights=[backfill_fight],
    )
    for job, winner in (("publish", "Ann Alder"), ("upsert", "Bo Birch")):
        cli.main([job, input_dir, f"{tmp_path}/{job}"])
        cli.main(["analyze", "fighter_records", f"{tmp_path}/{job}", output_dir])
        records_df = spark.read.parquet(f"{output_dir}/fighter_records")
        assert_rows_equal(records_df.filter("wins = 1").select("fighter"), [(winner,)])

    before = run_identities(spark, f"{tmp_path}/upsert", output_dir).collect()
    cli.main(["backfill", input_dir, f"{tmp_path}/upsert"])
    after = run_identities(spark, f"{tmp_path}/upsert", output_dir).collect()
    assert set(before) < set(after) and len({row.fighter_id for row in after}) == 3


def test_screen_links_filters_by_previous_fetch_summary(spark, tmp_path):
    links = [samples.make_link(n, f"/{name}") for n, name in enumerate("abc")]
    links_dir = append_input_tables(spark, tmp_path / "links", found_links=links)
    summary_dir = f"{tmp_path}/summary"
    for fetched, unseen in (("/a", "bc"), ("/b", "c")):
        log_dir = append_input_tables(
            spark, tmp_path / "log", fetched_pages=[make_fetch(1, fetched, "")]
        )
        cli.main(["fetch-summary", log_dir, summary_dir])
        cli.main(["screen-links", links_dir, summary_dir, str(tmp_path)])
        screened_df = spark.read.parquet(f"{tmp_path}/screened_links")
        assert_rows_equal(
            screened_df, [(f"{samples.SITE_URL}/{name}",) for name in unseen]
        )


def test_stream_processes_backlog_in_micro_batches(spark, tmp_path):
    for n in range(2):
        input_dir = append_input_tables(
            spark, tmp_path / "in", fight_updates=[samples.update(n, n)]
        )
    cli.main(
        ["stream-fighter-records", input_dir, str(tmp_path), "--files-per-batch", "1"]
    )
    assert len(list(tmp_path.glob("records/*"))) == 2


def test_runs_query_by_name(spark, tmp_path):
    input_dir = append_input_tables(
        spark, tmp_path, crawl_starts=[samples.start(n_pages=3)]
    )
    cli.main(["query", "seed_urls", input_dir, str(tmp_path)])
    assert spark.read.parquet(f"{tmp_path}/seed_urls").count() == 3


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "output" in capsys.readouterr().out

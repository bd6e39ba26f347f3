"""Check that every query expressible in SQL matches its DuckDB reference statement."""

import pytest

from ringside.queries import analytics, cleaning, discovery, links, pages, streams
from tests.helpers import assert_rows_equal, run_duckdb_query

STATEMENTS = {
    pages.scan_pages: "stored_snapshots",
    pages.usable_pages: "usable_fetches",
    pages.current_pages: "current_pages",
    pages.page_versions: "page_versions",
    pages.page_change_rates: "page_change_rates",
    links.seed_urls: "seed_urls",
    links.url_key: "url_keys",
    links.resolve_url: "resolved_links",
    links.dedup_links: "deduplicated_links",
    links.unseen_links: "unseen_links",
    links.link_freshness: "link_freshness",
    links.failed_requests: "failed_requests",
    cleaning.wrangle_fights: "wrangled_fights",
    cleaning.wrangle_event_links: "event_links_with_nulls",
    cleaning.publish_fights: "published_fights",
    cleaning.upsert_fights: "updated_fights",
    cleaning.write_csv: "fights_after_csv",
    cleaning.profile_table: "column_profiles",
    cleaning.coercion_losses: "lost_values",
    cleaning.fill_numeric: "filled_numbers",
    cleaning.apply_schema: "declared_columns",
    cleaning.strip_strings: "stripped_fights",
    cleaning.nullify_tokens: "fights_with_nulls",
    cleaning.fill_constant: "fights_with_referees",
    cleaning.coerce_numeric: "plain_numbers",
    cleaning.select_numeric: "numeric_columns",
    cleaning.sum_columns: "strike_totals",
    cleaning.drop_duplicate_rows: "distinct_fights",
    cleaning.map_columns: "single_line_fights",
    cleaning.parse_date: "parsed_dates",
    cleaning.duration_seconds: "control_seconds",
    cleaning.split_landed: "strike_counts",
    analytics.validate_fights: "violations",
    analytics.duplicate_bouts: "duplicate_bouts",
    analytics.fight_conflicts: "conflicting_columns",
    analytics.fight_history: "corrections",
    analytics.fight_durations: "fight_durations",
    analytics.fighter_bouts: "fighter_bouts",
    analytics.fighter_records: "fighter_records",
    analytics.fighter_striking: "fighter_striking",
    analytics.win_streaks: "win_streaks",
    analytics.prefight_form: "prefight_form",
    analytics.common_opponents: "common_opponents",
    analytics.head_to_head: "head_to_head",
    analytics.method_trends: "method_trends",
    analytics.referee_stats: "referee_stats",
    analytics.location_rollup: "location_rollup",
    analytics.top_performances: "top_performances",
    analytics.fighter_name_variants: "name_variants",
    discovery.url_parameter_rules: "parameter_rules",
    streams.stream_fetch_delays: "fetch_delays",
    streams.stream_frontier: "frontier",
    streams.stream_fetch_health: "fetch_health",
    streams.stream_fighter_records: "live_fighter_records",
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_duckdb_reference(spark, data_dir, duck, query):
    expected = run_duckdb_query(duck, STATEMENTS[query])
    assert expected
    assert_rows_equal(query(spark, data_dir), expected)

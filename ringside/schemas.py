"""Column lists of the fight tables and the declared schemas of the input tables."""

SIDES = (1, 2)


def side_columns(*prefixes: str) -> tuple[str, ...]:
    """Return both fighters' column names for each prefix: ``kd`` gives ``kd_1`` and ``kd_2``."""
    return tuple(f"{prefix}_{side}" for prefix in prefixes for side in SIDES)


def text_schema(columns: tuple[str, ...]) -> str:
    """Return a DDL schema that declares every column as a string."""
    return ", ".join(f"{column} string" for column in columns)


STRIKE_TARGETS = ("sig_head", "sig_body", "sig_leg")

HARVESTED_COLUMNS = (
    "fight_link",
    "date",
    "location",
    "method",
    "round",
    "time",
    "time_format",
    "referee",
    "details",
    *side_columns("name", "stage_name", "win_loss", "kd", "sig_str", "total_str"),
)
RAW_FIGHT_COLUMNS = (*HARVESTED_COLUMNS, *side_columns(*STRIKE_TARGETS, "ctrl"))

COUNT_COLUMNS = ("round", *side_columns("kd", *STRIKE_TARGETS))
DERIVED_COLUMNS = (
    *side_columns("total_sig_strikes"),
    "ctrl_1_seconds",
    "ctrl_2_seconds",
)
_CLEAN_TYPES = {
    "date": "date",
    **dict.fromkeys(COUNT_COLUMNS + DERIVED_COLUMNS, "bigint"),
}
CLEAN_FIGHT_COLUMNS = RAW_FIGHT_COLUMNS + DERIVED_COLUMNS
CLEAN_FIGHT_SCHEMA = ", ".join(
    f"{c} {_CLEAN_TYPES.get(c, 'string')}" for c in CLEAN_FIGHT_COLUMNS
)

# Placeholder for a missing referee, method or location.
UNKNOWN = "Unknown"

# Sort order for deduplicating scrapes of the same fight. The last row is kept.
UPDATE_ORDER = ("scraped_at", "update_id")

TABLE_SCHEMAS = {
    "crawl_starts": "start_id bigint, url_template string, n_pages int",
    "fetched_pages": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz, status int,"
        " redirect_to string, html string"
    ),
    "found_links": (
        "link_id bigint, found_at timestamp_ntz, parent_url string, pos int, href string"
    ),
    "raw_fights": text_schema(RAW_FIGHT_COLUMNS),
    "backfill_fights": text_schema(RAW_FIGHT_COLUMNS),
    "raw_event_links": "event_link string",
    "fight_updates": (
        f"update_id bigint, scraped_at timestamp_ntz, {text_schema(RAW_FIGHT_COLUMNS)}"
    ),
    "csv_files": "file_id bigint, file_path string, content string",
    "pages": "page_id bigint, url string, html string",
}

"""Deduplication, latest-record selection and conflict detection for rows that share a key.

Rows are selected with aggregations, so they are reduced map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringside.functions.sql import quote, quote_all
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.workspace import materialize


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns. Nulls compare equal."""
    return df.distinct()


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest full row for each key, ordered by ``order``. Nulls sort first."""
    value_cols = quote_all(name for name in df.columns if name not in keys)
    latest_rows = aggregate_by(
        df, keys, _row=f"max_by(struct({value_cols}), struct({quote_all(order)}))"
    )
    return latest_rows.selectExpr(
        *(quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns)
    )


def changed_rows(new: DataFrame, old: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the changes from ``old`` to ``new``: upserts, and null-valued rows for deleted keys.

    Both inputs must have one row per key.
    """
    values = f"struct({quote_all(name for name in new.columns if name not in keys)})"
    after = new.selectExpr(*map(quote, keys), f"{values} AS _after")
    before = old.selectExpr(*map(quote, keys), f"{values} AS _before")
    joined = after.join(before, list(keys), "full")
    return joined.filter("NOT _after <=> _before").select(*keys, "_after.*")


def consistent_rows(df: DataFrame, key: str) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical.

    Rows are compared within each key by a 64-bit fingerprint, so only the columns that the caller
    reads downstream are shuffled.
    """
    values = {name: f"first({quote(name)})" for name in df.columns if name != key}
    return _compare_versions(df, key, **values).filter("_settled").drop("_settled")


def conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows excluded by ``consistent_rows``: conflicting versions and null keys.

    The conflicting keys are materialized first. If there are few, no other row is shuffled in full.
    """
    conflicting_keys = materialize(
        _compare_versions(df, key).filter("NOT _settled"), "disputed"
    )
    flagged = salted_join(df, conflicting_keys, key, "left")
    return (
        flagged.filter(f"NOT _settled OR {quote(key)} IS NULL")
        .drop("_settled")
        .distinct()
    )


def _compare_versions(df: DataFrame, key: str, /, **values: str) -> DataFrame:
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_inputs = ", ".join(
        f"{quote(name)}, {quote(name)} IS NULL" for name in df.columns
    )
    return aggregate_by(
        derive(df, _print=f"xxhash64({hash_inputs})"),
        [key],
        _settled=f"{quote(key)} IS NOT NULL AND min(_print) = max(_print)",
        **values,
    )

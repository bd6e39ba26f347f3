"""Consolidate cleaned fights from multiple sources into a master table with one row per bout."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from ringside.functions.sql import literal
from ringside.operators.columns import derive, aggregate_by
from ringside.operators.skew import salted_join
from ringside.schemas import CLEAN_FIGHT_COLUMNS
from ringside.workspace import materialize


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union all sources, tagging each row with its ``source`` name and ``precedence``."""
    return reduce(DataFrame.union, _tag_sources(sources))


def consolidate(sources: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return the master table and a mapping from each merged link to its ``surviving_link``.

    Each source must have one row per link, and earlier sources take precedence. Links with the same
    date and pair of names are treated as one bout and counted in ``n_links``. The row from the
    earliest source survives, with ties broken by the smallest link.

    Both deduplication steps use links and hashes, so a source partitioned by link is not shuffled.
    """
    has_bout_key = "date IS NOT NULL AND name_1 IS NOT NULL AND name_2 IS NOT NULL"
    bout_key = f"""struct(date, least(name_1, name_2) AS a, greatest(name_1, name_2) AS b,
        IF({has_bout_key}, NULL, fight_link) AS alone)"""
    fights = derive(
        _deduplicate_by_link(sources), bout=bout_key, bout_hash=f"xxhash64({bout_key})"
    )
    dup_hashes = (
        aggregate_by(fights, ["bout_hash"], n="count(*)").filter("n > 1").drop("n")
    )
    dup_hashes = materialize(dup_hashes, "repeated")
    unique_fights = derive(
        salted_join(fights, dup_hashes, "bout_hash", "left_anti"), n_links="1L"
    )
    candidates = materialize(
        salted_join(fights, dup_hashes, "bout_hash", "left_semi"), "suspects"
    )

    survivors = aggregate_by(
        candidates,
        ["bout"],
        surviving_link="min(struct(-precedence, fight_link)).fight_link",
        n_links="count(*)",
    )
    resolved = salted_join(candidates, materialize(survivors, "bouts"), "bout")
    columns = [*CLEAN_FIGHT_COLUMNS, "source", "n_links"]
    master = unique_fights[columns].union(
        resolved.filter("surviving_link = fight_link")[columns]
    )
    merged = resolved.filter("surviving_link != fight_link")
    return master, merged.select("fight_link", "source", "surviving_link")


def _deduplicate_by_link(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize and union the sources, dropping rows whose link is in an earlier source."""
    first, *rest = _tag_sources(sources)
    deduped = materialize(first, "links")
    for df in rest:
        new_rows = df.join(
            deduped.select("fight_link").hint("merge"), "fight_link", "left_anti"
        )
        deduped = deduped.unionByName(materialize(new_rows, "links"))
    return deduped


def _tag_sources(sources: Mapping[str, DataFrame]) -> list[DataFrame]:
    return [
        derive(
            df.select(*CLEAN_FIGHT_COLUMNS),
            source=literal(name),
            precedence=str(-index),
        )
        for index, (name, df) in enumerate(sources.items())
    ]

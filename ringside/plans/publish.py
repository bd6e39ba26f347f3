"""The published fight table: one typed row per fight, partitioned by year and updated by upsert."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ringside.operators.columns import derive, strip_strings
from ringside.operators.versions import conflicting_rows, latest, consistent_rows
from ringside.plans.wrangle import clean_fights
from ringside.schemas import CLEAN_FIGHT_SCHEMA, UPDATE_ORDER
from ringside.sources.change_log import ChangeLog
from ringside.workspace import exists, list_committed_folders, materialize

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MERGED_DIR = "merged_fights"


class RepublishError(ValueError):
    """Publishing would duplicate a fight across year partitions or overwrite merged updates."""


def published_fights(raw: DataFrame) -> DataFrame:
    """Return the stripped and cleaned fights whose link has exactly one version."""
    return consistent_rows(clean_fights(strip_strings(raw)), "fight_link")


def split_for_publishing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the input once and return the ``published_fights`` and the quarantined rows.

    Rows are quarantined if they have no link or are conflicting versions with no tiebreaker.
    """
    cleaned = materialize(clean_fights(strip_strings(raw)), "cleaned")
    return consistent_rows(cleaned, "fight_link"), conflicting_rows(
        cleaned, "fight_link"
    )


def publish(raw: DataFrame, output: str, years: Collection[int | None] = ()) -> None:
    """Write ``fights`` and ``quarantine``, partitioned by year.

    If ``years`` is given, only those partitions are overwritten in both tables, and nothing is
    written if one of their fights is already published in another year. Updates that a
    ``FightStore`` merged into the same directory are preserved and still override published rows.
    """
    existing_dirs = list_committed_folders(raw.sparkSession, f"{output}/fights")
    if any(name.startswith("batches-") for name in existing_dirs):
        raise RepublishError(
            f"{output}/fights holds merged batches; rename it to {_MERGED_DIR} first"
        )
    fights, quarantine = split_for_publishing(raw)
    if years and exists(raw.sparkSession, f"{output}/fights"):
        year_filter = " OR ".join(map(_year_predicate, years))
        incoming = derive(fights.unionByName(quarantine), fight_year="year(date)")
        retained = read_by_year(raw.sparkSession, f"{output}/fights").filter(
            f"NOT ({year_filter})"
        )
        moved = retained.join(
            incoming.filter(year_filter).select("fight_link").distinct(), "fight_link"
        )
        stale_years = [
            str(year or "undated")
            for (year,) in moved[["fight_year"]].distinct().collect()
        ]
        if stale_years:
            raise RepublishError(
                f"Fights changed year; also republish {' '.join(sorted(stale_years))}"
            )
    write_by_year(fights, f"{output}/fights", years)
    write_by_year(quarantine, f"{output}/quarantine", years)


def write_by_year(
    fights: DataFrame, path: str, years: Collection[int | None] = ()
) -> None:
    """Write the fights partitioned by ``fight_year``.

    If ``years`` is given, only those partitions are overwritten, even if they end up empty. A year
    of None selects the undated fights.
    """
    with_year = derive(fights, fight_year="year(date)")
    if not years:
        # Rebalancing writes one file for a small partition and splits a large one across tasks.
        writer = with_year.hint("rebalance", "fight_year").write.partitionBy(
            "fight_year"
        )
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")
        return
    selected = materialize(
        with_year.filter(" OR ".join(map(_year_predicate, years))), "years"
    )
    for year in years:
        partition_dir = f"{path}/fight_year={_NULL_PARTITION if year is None else year}"
        selected.filter(_year_predicate(year)).drop("fight_year").write.parquet(
            partition_dir, "overwrite"
        )


def _year_predicate(year: int | None) -> str:
    return f"fight_year <=> {'NULL' if year is None else year}"


def read_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_by_year``. Filters on ``fight_year`` prune partitions."""
    return spark.read.schema(f"{CLEAN_FIGHT_SCHEMA}, fight_year int").parquet(path)


def standing_versions(versions: DataFrame) -> DataFrame:
    """Return the latest scrape per link, breaking ties by highest id. Null timestamps rank last."""
    return latest(versions, ["fight_link"], UPDATE_ORDER)


def updated_fights(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert all updates, giving the same result as a ``FightStore`` without maintaining one."""
    scrapes = clean_fights(strip_strings(updates)).filter("fight_link IS NOT NULL")
    scrapes = materialize(standing_versions(scrapes), "scrapes")
    # The published rows are already partitioned by link, so this join need not reshuffle them.
    unchanged = published.join(
        scrapes.select("fight_link").hint("merge"), "fight_link", "anti"
    )
    return unchanged.unionByName(scrapes, allowMissingColumns=True)


class FightStore:
    """The published fights with later scrapes upserted.

    The store holds the ``standing_versions``, so merges are idempotent and independent of batching
    and order. It writes to its own subdirectory and never modifies what ``publish`` wrote to the
    same directory, so the two jobs can run in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CLEAN_FIGHT_SCHEMA}, update_id bigint, scraped_at timestamp_ntz"
        self._spark = spark
        self._by_year = f"{path}/fights"
        merged_path = f"{path}/{_MERGED_DIR}"
        self._fights = ChangeLog(
            spark, merged_path, schema, standing_versions, "fight_link"
        )
        self._unlinked = ChangeLog(
            spark, f"{path}/unlinked", schema, lambda df: df.distinct()
        )

    def is_started(self) -> bool:
        """Return whether anything has been published or committed yet."""
        return exists(self._spark, self._by_year) or self._fights.next_number() > 0

    def add(self, published: DataFrame) -> None:
        """Insert the ``published_fights`` with new links, for an initial load or a backfill."""
        if self.is_started():
            published = published.join(self.read(), "fight_link", "left_anti")
        rows = derive(
            published,
            update_id="bigint(NULL)",
            scraped_at="CAST(NULL AS timestamp_ntz)",
        )
        self._fights.commit(rows)

    def merge(self, updates: DataFrame) -> None:
        """Clean and upsert a batch of scrapes, quarantining rows with no link after cleaning."""
        cleaned = clean_fights(strip_strings(updates))
        self._unlinked.commit(cleaned.filter("fight_link IS NULL"))
        self._fights.commit(cleaned.filter("fight_link IS NOT NULL"))

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge.

        Scrapes override published rows, which in turn override rows inserted by ``add``.
        """
        merged = self._fights.read()
        if not exists(self._spark, self._by_year):
            return merged
        published = read_by_year(self._spark, self._by_year).drop("fight_year")
        scraped = merged.filter("update_id IS NOT NULL")
        added = merged.filter("update_id IS NULL").join(
            published, "fight_link", "left_anti"
        )
        unchanged = published.join(scraped, "fight_link", "left_anti")
        return scraped.unionByName(added).unionByName(
            unchanged, allowMissingColumns=True
        )

    def unlinked(self) -> DataFrame:
        """Return the updates that were quarantined for having no link."""
        return self._unlinked.read()


def read_stored_fights(spark: SparkSession, path: str) -> DataFrame:
    """Read the fights from a directory written by a ``FightStore`` or by ``publish``."""
    store = FightStore(spark, path)
    return store.read() if store.is_started() else read_by_year(spark, f"{path}/fights")

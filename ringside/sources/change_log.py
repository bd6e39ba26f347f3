"""A merge-on-read table on plain Parquet, updated by appending numbered batches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringside.operators.columns import derive
from ringside.operators.skew import salted_join
from ringside.workspace import (
    estimate_size_bytes,
    list_committed_folders,
    can_broadcast,
    delete_managed_folder,
    write_managed_folder,
)

_NUM_BUCKETS = 4096


class _Segment(NamedTuple):
    """A folder holding the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int

    def __str__(self) -> str:
        return f"batches-{self.first}-{self.last}"


@dataclass(frozen=True)
class ChangeLog:
    """A table that writes each batch as a segment and applies ``merge`` to committed ones on read.

    A commit writes only its own rows, an interrupted commit leaves the previous version readable,
    and recommitting the latest batch ID overwrites that batch instead of duplicating it.
    ``merge`` must give the same result whether or not some of its input was already merged.
    Concurrent writers are not supported.

    If ``merge`` only combines rows with the same ``key``, rows are sorted by that column's hash
    bucket, so a lookup of a few keys reads only the Parquet pages for their buckets. ``zone`` is a
    SQL expression for a part of the key that tends to be shared within a batch, such as the host.
    When set, rows are sorted by zone first, and a lookup of any size reads only the matching zones.

    Once ``max_folders`` segments accumulate, the newest are compacted into one. A large segment is
    rewritten only when newer segments total half its size. Superseded segments written by the
    current run are deleted at the next compaction, which gives readers time to finish. Those from
    earlier runs are never deleted here; ``superseded`` lists them.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: str | None = None
    max_folders: int = 20
    zone: str | None = None

    def next_number(self) -> int:
        """Return the batch ID following the last committed one, or 0 for a new table."""
        return max((segment.last for segment in self._finished()), default=-1) + 1

    def commit(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge and write ``df`` as the given or next batch, and return the stored rows."""
        batch_id = self.next_number() if batch_id is None else batch_id
        segment = _Segment(batch_id, batch_id)
        self._write(df, segment)
        # Exclude the latest batch from compaction, since a restarted stream may have to rewrite it.
        if len(older_segments := self._live(before=batch_id)) >= max(
            self.max_folders, 2
        ):
            self._compact(older_segments)
        return self._scan([segment])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table. Pass the latest batch ID as ``before`` to read the previous version."""
        segments = self._live(before)
        base = self._scan(segments[:1])
        deltas = self._scan(segments[1:])
        if len(segments) < 2:
            return base
        if not (self.key and can_broadcast(changed_keys := deltas.select(self.key))):
            return self._merged(base.union(deltas))
        # Most rows are in the base segment and have no updates, so they can skip the merge.
        unchanged, changed = (
            base.join(changed_keys, self.key, how) for how in ("anti", "semi")
        )
        return self._merged(deltas.unionByName(changed)).unionByName(unchanged)

    def look_up(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` whose ``key`` appears in the materialized ``keys`` table."""
        keys = keys.select(self.key).distinct()
        hashes = keys.selectExpr(
            *(f"collect_set({sql})" for sql in self._places().values())
        ).first()
        zones, buckets = (", ".join(map(str, values)) or "NULL" for values in hashes)
        scan_live = partial(self._scan, self._live(before))
        df = scan_live(f"_zone IN ({zones}) AND _bucket IN ({buckets})")
        # Older segments have no zones. Scan them separately, as an OR prevents row group pruning.
        df = df.union(scan_live(f"_zone IS NULL AND _bucket IN ({buckets})"))
        return self._merged(
            salted_join(df, keys, self.key, "left_semi").select(df.columns)
        )

    def superseded(self) -> list[str]:
        """Return the paths of segments no longer read, which a retention policy may delete."""
        return [
            f"{self.path}/{segment}"
            for segment in sorted({*self._finished()} - {*self._live()})
        ]

    def _compact(self, segments: list[_Segment]) -> None:
        for superseded_path in self.superseded():
            delete_managed_folder(self.spark, superseded_path)
        sizes = [estimate_size_bytes(self._scan([segment])) for segment in segments]
        start_indices = (
            i for i in range(len(sizes) - 2) if sizes[i] <= 2 * sum(sizes[i + 1 :])
        )
        to_compact = segments[next(start_indices, -2) :]
        self._write(
            self._scan(to_compact), _Segment(to_compact[0].first, to_compact[-1].last)
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        df = self._merged(df)
        if self.key:
            rebalance_column = "_zone" if self.zone else "_bucket"
            df = derive(df, **self._places()).hint("rebalance", rebalance_column)
            df = df.sortWithinPartitions(*self._places())
        write_managed_folder(df, f"{self.path}/{segment}")

    def _scan(self, segments: Sequence[_Segment], condition: str = "true") -> DataFrame:
        schema_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        reader = self.spark.read.schema(f"{schema_ddl}, _zone int, _bucket int")
        df = reader.parquet(*(f"{self.path}/{segment}" for segment in segments))
        return df.filter(condition).drop(*self._places())

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    def _places(self) -> dict[str, str]:
        exprs = {"_zone": self.zone or "NULL", "_bucket": self.key}
        return {
            name: f"int(pmod(xxhash64(string({sql})), {_NUM_BUCKETS}))"
            for name, sql in exprs.items()
        }

    def _live(self, before: int | None = None) -> list[_Segment]:
        """Return the committed segments that have not been superseded, oldest first."""
        live_segments: list[_Segment] = []
        for segment in sorted(
            self._finished(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_superseded = live_segments and segment.last <= live_segments[-1].last
            if not is_superseded and (before is None or segment.last < before):
                live_segments.append(segment)
        return live_segments

    def _finished(self) -> list[_Segment]:
        names = list_committed_folders(self.spark, self.path)
        matches = filter(
            None, (re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in names)
        )
        return [_Segment(int(match[1]), int(match[2])) for match in matches]

"""An incremental Parquet table with exactly-once commits, tracked by batch ID."""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from fieldcast.schema import LOCATION
from fieldcast.sources.storage import Folder
from fieldcast.sources.tables import local_table

MAX_BUCKETS = 1024
BUCKET_COLUMN = "_bucket"

_CHANGES, _SNAPSHOT = "changes", "snapshot"
# Each segment's _STATE holds the table state as of that segment. _RECENT, in the table root,
# names the last two segments.
_STATE, _RECENT = "_STATE", "_RECENT"


class _Segment(NamedTuple):
    """A data subfolder, its active buckets, and its compaction level."""

    name: str
    buckets: list[int]
    level: int


class _TableState(NamedTuple):
    """The latest segment name, committed batch ID ranges, and active segments (oldest first)."""

    name: str
    n_buckets: int
    applied: list[list[int]]
    parts: list[_Segment]

    @property
    def last_batch(self) -> int:
        return self.applied[-1][1] if self.applied else -1

    def after(self, batch_id: int) -> _TableState:
        if self.applied and batch_id == self.last_batch + 1:
            return self._replace(
                applied=[*self.applied[:-1], [self.applied[-1][0], batch_id]]
            )
        return self._replace(applied=[*self.applied, [batch_id, batch_id]])


class IncrementalTable:
    """A table that writes each batch's changed rows to a new segment, visible once committed.

    A partially written batch is invisible to readers and safe to retry. Concurrent writers are
    not supported.

    With a ``key``, batches are upserted. If the key includes the location, rows are hashed by
    location into ``buckets``, which defaults to the shuffle partition count at the first batch.
    Lookups read only the relevant buckets, and a bucket is compacted once it spans more than
    ``snapshot_every`` segments. Without a key, batches are appended, and every ``snapshot_every``
    segments of the same level are compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        snapshot_every: int = 50,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._snapshot_every = snapshot_every
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._first_buckets = (
            min(requested_buckets, MAX_BUCKETS) if set(LOCATION) <= set(key) else 1
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return self._state().last_batch

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given batch has been committed."""
        return any(first <= batch_id <= last for first, last in self._state().applied)

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` and repartition to one partition per bucket.

        Downstream steps that group by that column first avoid another shuffle. So does
        :meth:`commit`, which preserves partitioning and row order if the column is still present.
        """
        n_buckets = self._state().n_buckets
        bucket = _bucket_expr(n_buckets).cast("int")
        return df.withColumn(BUCKET_COLUMN, bucket).repartitionById(
            n_buckets, BUCKET_COLUMN
        )

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        """Commit a batch with at most one row per key. Return False if it was already committed.

        Batch IDs may have gaps, but committing a skipped ID later raises ``ValueError``.
        """
        state = self._state()
        if batch_id <= state.last_batch:
            if self.has_batch(batch_id):
                return False
            raise ValueError(
                f"batch {batch_id} is new, but follows batch {state.last_batch}"
            )
        state = self._add_part(state.after(batch_id), df, _CHANGES, level=0)
        if self._key:
            self._fold_crowded_buckets(state)
        else:
            self._fold_latest_parts(state)
        return True

    def read(self, lookup_df: DataFrame | None = None, **derived: Column) -> DataFrame:
        """Return the current rows, optionally semi-joined with ``lookup_df`` on all its columns.

        ``derived`` columns are computed at scan time to avoid shuffling their inputs.
        """
        state = self._state()
        if lookup_df is None or not state.parts:
            return self._current(
                self._scans(state.parts, range(state.n_buckets), **derived)
            )

        join_keys = lookup_df.columns
        buckets = sequence(lit(0), lit(state.n_buckets - 1))
        if set(LOCATION) <= set(join_keys):
            buckets = collect_set(_bucket_expr(state.n_buckets))
        bucket_ids, *bounds = lookup_df.agg(
            buckets, *(array(F.min(c), F.max(c)) for c in join_keys)
        ).first()
        # Within a bucket, the min/max filter lets Parquet skip out-of-range pages.
        in_bounds = reduce(
            and_, (col(c).between(*min_max) for c, min_max in zip(join_keys, bounds))
        )
        scans = self._scans(state.parts, set(bucket_ids), **derived)
        keys_df = lookup_df.distinct()
        return self._current(
            [scan.filter(in_bounds).join(keys_df, join_keys, "semi") for scan in scans]
        )

    def superseded_paths(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention job may delete."""
        state, paths = self._state(), []
        active_buckets = {state.name: []} | {
            segment.name: segment.buckets for segment in state.parts
        }
        for name in sorted(self._folder.committed_children()):
            folder = self._folder / name
            if name in active_buckets:
                superseded_buckets = set(_list_buckets(folder)).difference(
                    active_buckets[name]
                )
                paths += [
                    self._path(name, bucket) for bucket in sorted(superseded_buckets)
                ]
            elif name < state.name:
                paths.append(folder.path)
        return paths

    def _state(self) -> _TableState:
        """Load the latest state via ``_RECENT``, or a full listing if it is missing or truncated."""
        pointer = self._folder.read_text(_RECENT) if self._folder.has(_RECENT) else ""
        names = (
            pointer.split()
            if pointer.endswith("\n")
            else self._folder.committed_children()
        )
        latest = next(
            filter(Folder.is_committed, (self._folder / name for name in names)), None
        )
        if latest is None:
            return _TableState("", self._first_buckets, [], [])
        state = _TableState(**json.loads(latest.read_text(_STATE)))
        return state._replace(parts=[_Segment(*segment) for segment in state.parts])

    def _add_part(
        self, state: _TableState, df: DataFrame, kind: str, level: int
    ) -> _TableState:
        name = f"{state.last_batch:019d}-{kind}"
        target = self._folder / name
        batch_id = lit(state.last_batch).cast("bigint")
        if BUCKET_COLUMN in df.columns:
            bucketed_df = df.select(*self._columns, BUCKET_COLUMN)
        else:
            bucketed_df = df.select(*self._columns).withColumn(
                BUCKET_COLUMN, _bucket_expr(state.n_buckets)
            )
            if state.n_buckets > 1 or level > 0:
                bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
            bucketed_df = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, *self._key)
        writer = bucketed_df.withColumn("_batch", batch_id).write.partitionBy(
            BUCKET_COLUMN
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            target.path
        )

        segments = [*state.parts, _Segment(name, _list_buckets(target), level)]
        new_state = state._replace(name=name, parts=[s for s in segments if s.buckets])
        target.write_text(_STATE, json.dumps(new_state._asdict()))
        self._folder.write_text(_RECENT, f"{name} {state.name}\n")
        target.commit()
        return new_state

    def _fold_crowded_buckets(self, state: _TableState) -> None:
        segment_counts = Counter(
            bucket for segment in state.parts for bucket in segment.buckets
        )
        if to_compact := {
            bucket for bucket, n in segment_counts.items() if n > self._snapshot_every
        }:
            compacted_df = self._current(self._scans(state.parts, to_compact))
            remaining = [
                s._replace(buckets=sorted(set(s.buckets) - to_compact))
                for s in state.parts
            ]
            self._add_part(
                state._replace(parts=remaining), compacted_df, _SNAPSHOT, level=1
            )

    def _fold_latest_parts(self, state: _TableState) -> None:
        """Run tiered compaction, rewriting each row once per power of ``snapshot_every``."""
        while True:
            older = state.parts[: -self._snapshot_every]
            latest = state.parts[len(older) :]
            if (
                len(latest) < max(self._snapshot_every, 2)
                or latest[0].level != latest[-1].level
            ):
                return
            compacted_df = self._current(self._scans(latest, [0]))
            level = latest[0].level + 1
            kind = f"{_SNAPSHOT}{level:02d}"
            state = self._add_part(
                state._replace(parts=older), compacted_df, kind, level
            )

    def _scans(
        self, parts: Sequence[_Segment], buckets: Collection[int], **derived: Column
    ) -> list[DataFrame]:
        """Return a base scan of each bucket's oldest segment, and a scan of any later changes.

        For append-only tables, the base scan covers all segments.
        """
        base_paths = []
        change_paths = []
        seen_buckets = set()
        for segment in parts:
            for bucket in filter(buckets.__contains__, segment.buckets):
                paths = (
                    change_paths if self._key and bucket in seen_buckets else base_paths
                )
                paths.append(self._path(segment.name, bucket))
                seen_buckets.add(bucket)
        schema = f"{self._schema}, _batch bigint"
        reader = self._spark.read.schema(schema)
        scans = [
            reader.parquet(*paths) for paths in (base_paths, change_paths) if paths
        ]
        return [
            s.withColumns(derived)
            for s in scans or [local_table(self._spark, [], schema)]
        ]

    def _current(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Merge the latest change for each key into the base.

        Uses an anti-join to avoid shuffling the large base as long as the changes are small.
        """
        if len(scans) < 2:
            return scans[0].drop("_batch")
        base_df, changes_df = scans
        newest_first = Window.partitionBy(*self._key).orderBy(desc("_batch"))
        ranked_df = changes_df.withColumn("_age", row_number().over(newest_first))
        latest_df = ranked_df.filter(col("_age") == 1).drop("_age")
        merged_df = base_df.join(changes_df, self._key, "left_anti").unionByName(
            latest_df
        )
        return merged_df.select(base_df.columns).drop("_batch")

    def _path(self, name: str, bucket: int) -> str:
        return posixpath.join(self._folder.path, name, f"_bucket={bucket}")


def _bucket_expr(n_buckets: int) -> Column:
    coordinates = (col(name).cast("double") for name in LOCATION)
    return pmod(xxhash64(*coordinates), lit(n_buckets)) if n_buckets > 1 else lit(0)


def _list_buckets(folder: Folder) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in folder.names("_bucket=*"))

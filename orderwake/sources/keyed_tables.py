"""Range-partitioned tables with one row per key.

An upsert merges a batch into the affected ranges and overwrites them, as a backfill does with day
partitions. Ids increase over time and most changes affect recent orders, so most ranges are not rewritten.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderwake.session import cached, concurrent_writer_settings
from orderwake.sources.commits import Batch, Commit, Folders, Key, WriteConflict
from orderwake.sources.key_ranges import KeySpace, ascending, sort_order
from orderwake.sources.parquet_tables import (
    ParquetTable,
    Rewrite,
    has_small_files,
    select_compaction_candidates,
)
from orderwake.sources.sorted_pieces import get_sort_task_count

_RANGE = "range"


class UpsertCounts(NamedTuple):
    """Counts of keys inserted, updated and deleted by an upsert; None if unknown."""

    inserted: int | None = None
    updated: int | None = None
    deleted: int | None = None


class KeyedTable(ParquetTable):
    """A table where each folder holds the keys from its ``start`` up to the next folder's. Null is a valid key."""

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        raise TypeError(f"{self._root.uri} keeps one row per key; use upsert")

    def delete(self, condition: str) -> None:
        raise TypeError(f"{self._root.uri} keeps one row per key; use upsert")

    def overwrite(self, df: DataFrame, notes: Mapping[str, int] | None = None) -> None:
        with cached(self._conform(df)) as cached_df:
            super().overwrite(cached_df, notes)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        delete: Column | None = None,
        guard: str | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> UpsertCounts:
        """Upsert rows, which must have unique keys. Rows matching ``delete`` remove their key instead.

        With a ``guard`` column, an existing row changes only if both values are non-null and new >= existing.
        The upsert retries on a conflict with a compaction, and fails on a conflict with another upsert.
        """
        if self.holds(batch):
            return UpsertCounts()
        notes = {**(notes or {}), "upserts": self.notes().get("upserts", 0) + 1}
        flagged_df = df.withColumn(
            "_deletes", F.lit(False) if delete is None else delete.eqNullSafe(True)
        )
        with cached(self._conform(flagged_df, "_deletes")) as changes:
            while True:
                try:
                    return self._merge(changes, guard, batch, notes)
                except WriteConflict:
                    if self.notes().get("upserts", 0) >= notes["upserts"]:
                        raise

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the ranges that cover any of ``keys``, pruning the other ranges."""
        return self._scan(self._touched_by(keys))

    def lookup_between(self, bounds: DataFrame) -> DataFrame:
        """Like ``lookup``, for all keys between the key structs ``low`` and ``high`` of any row."""
        return self._scan(self._touched_by(bounds, "low.", "high."))

    def start_compaction(self, target_bytes: int) -> list[Rewrite]:
        """Stage rewrites that merge adjacent small ranges and split large sets of small files into ranges."""
        rewrites = [
            Rewrite(group, {})
            for group in self._small_runs(target_bytes)
            if select_compaction_candidates(group, target_bytes)
        ]
        if not rewrites:
            return []
        group_starts = [
            next(iter(old_folders.values())).start for old_folders, _ in rewrites
        ]
        split_points = []
        for old_folders, _ in rewrites:
            if (num_files := self._files_needed(old_folders, target_bytes)) > 1:
                split_points += self._keys.even_cuts(self._scan(old_folders), num_files)
        starts = ascending(group_starts + split_points)
        df = self._scan([name for old_folders, _ in rewrites for name in old_folders])
        for name, folder in self._write_large_ranges(df, starts).items():
            rewrites[
                bisect_right(group_starts, sort_order(folder.start), key=sort_order) - 1
            ].new[name] = folder
        return rewrites

    @cached_property
    def _keys(self) -> KeySpace:
        latest_commit = self._commits.latest()
        return KeySpace(
            {name: latest_commit.columns[name] for name in latest_commit.key}
        )

    def _ranges(self) -> Folders:
        """Return the live folders in key order. The first has no lower bound, regardless of its stored ``start``."""
        ordered = sorted(
            self._commits.latest().folders.items(),
            key=lambda item: sort_order(item[1].start),
        )
        return dict(ordered) | {
            name: first._replace(start=self._keys.lowest) for name, first in ordered[:1]
        }

    def _touched_by(
        self, df: DataFrame, low_prefix: str = "", high_prefix: str = ""
    ) -> Folders:
        ranges = self._ranges()
        if len(ranges) < 2:
            return ranges
        starts = [folder.start for folder in ranges.values()]
        indexed_df = self._keys.with_range(df, _RANGE, starts, low_prefix)
        if high_prefix != low_prefix:
            bounds = (
                self._keys.with_range(indexed_df, "_last", starts, high_prefix)
                .select(_RANGE, "_last")
                .distinct()
            )
            indexed_df = bounds.select(
                F.explode(F.sequence(_RANGE, "_last")).alias(_RANGE)
            )
        affected_indices = {
            index for (index,) in indexed_df.select(_RANGE).distinct().collect()
        }
        return {
            name: folder
            for index, (name, folder) in enumerate(ranges.items())
            if index in affected_indices
        }

    def _merge(
        self,
        changes: DataFrame,
        guard: str | None,
        batch: Batch | None,
        notes: Mapping[str, int],
    ) -> UpsertCounts:
        """Merge with one shuffle and sort, placing each change after its existing row and the output in key order."""
        old_folders = self._touched_by(changes)
        combined_df = self._scan(old_folders).unionByName(
            changes, allowMissingColumns=True
        )
        existing_starts = [folder.start for folder in old_folders.values()] or [
            self._keys.lowest
        ]
        starts = ascending(existing_starts + self._keys.natural_cuts(combined_df))

        # Key columns go first: Spark sorts fastest on the leading column, and the range is constant within a task.
        key_window = Window.partitionBy(*self._keys.columns, _RANGE).orderBy("_deletes")
        guard_value = F.col(guard) if guard else F.lit(0)
        flagged_df = self._in_ranges(combined_df, starts).withColumns(
            {
                "_is_new": F.isnotnull("_deletes")
                & F.isnull(F.lag(F.lit(True)).over(key_window)),
                "_replaces": (
                    guard_value >= F.lag(guard_value).over(key_window)
                ).eqNullSafe(True),
                "_is_replaced": (
                    F.lead(guard_value).over(key_window) >= guard_value
                ).eqNullSafe(True),
            }
        )
        observation = Observation()
        observed_df = flagged_df.observe(
            observation,
            F.expr("count_if(_is_new AND NOT _deletes) AS inserted"),
            F.expr("count_if(_replaces AND NOT _deletes) AS updated"),
            F.expr("count_if(_replaces AND _deletes) AS deleted"),
        )
        merged_df = observed_df.where(
            "if(_deletes IS NULL, NOT _is_replaced, (_is_new OR _replaces) AND NOT _deletes)"
        )
        new_folders = self._write_ranges(
            merged_df.drop("_deletes", "_is_new", "_replaces", "_is_replaced"), starts
        )

        def replace_folders(latest_commit: Commit) -> Folders:
            if latest_commit.notes.get("upserts", 0) >= notes["upserts"]:
                raise WriteConflict(f"another job is upserting into {self._root.uri}")
            return self._swapped(latest_commit, Rewrite(old_folders, new_folders))

        self._commit(replace_folders, batch, notes)
        return UpsertCounts(**observation.get)

    def _small_runs(self, target_bytes: int) -> Iterator[Folders]:
        """Yield groups of adjacent small ranges, starting a new group when the target size would be exceeded."""
        group, group_bytes = {}, 0
        for name, folder in self._ranges().items():
            if (
                not has_small_files(folder, target_bytes)
                or group_bytes + folder.bytes > target_bytes
            ):
                yield group
                group, group_bytes = {}, 0
            if has_small_files(folder, target_bytes):
                group[name], group_bytes = folder, group_bytes + folder.bytes
        yield group

    def _lay_out(self, df: DataFrame) -> Folders:
        starts = ascending([self._keys.lowest, *self._keys.natural_cuts(df)])
        return self._write_ranges(self._in_ranges(df, starts), starts)

    def _in_ranges(self, df: DataFrame, starts: Sequence[Key]) -> DataFrame:
        return self._keys.with_range(df, _RANGE, starts).repartitionById(
            len(starts), _RANGE
        )

    def _write_ranges(
        self, partitioned_df: DataFrame, starts: Sequence[Key]
    ) -> Folders:
        with concurrent_writer_settings(partitioned_df.sparkSession):
            written = self._write(
                partitioned_df.sortWithinPartitions(*self._keys.columns), _RANGE
            )
        return {
            name: folder._replace(start=starts[int(name.rpartition("=")[2])])
            for name, folder in written.items()
        }

    def _write_large_ranges(self, df: DataFrame, starts: Sequence[Key]) -> Folders:
        """Write one sorted file per range, even when a range is too large to sort in a single task."""
        if (num_tasks := get_sort_task_count(df)) == 1:
            return self._write_ranges(self._in_ranges(df, starts), starts)
        sorted_df = df.repartitionByRange(
            num_tasks, *self._keys.columns
        ).sortWithinPartitions(*self._keys.columns)
        written = self._write_pieces(
            self._keys.with_range(sorted_df, _RANGE, starts), _RANGE
        )
        return {
            name: folder._replace(start=starts[index])
            for index, name, folder in written
        }

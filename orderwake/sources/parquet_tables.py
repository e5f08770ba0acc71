"""Tables backed by plain Parquet, for clusters without a transactional catalog.

Spark does all reading, merging and rewriting; these classes only select the folders. Data files are
never modified or deleted, so readers are isolated from writers and an interrupted job leaves the
table unchanged. Reading a table is a plain scan of its active folders.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderwake.functions.files import ROW_ID, row_id
from orderwake.functions.times import utc_day
from orderwake.schemas import to_ddl
from orderwake.session import default_settings, create_local_dataframe
from orderwake.sources.commits import (
    Batch,
    Commit,
    Commits,
    Folder,
    Folders,
    WriteConflict,
)
from orderwake.sources.locations import Location
from orderwake.sources.sorted_pieces import (
    read_files_in_order,
    get_sort_task_count,
    staged_pieces,
)

FILE_COLUMNS = {
    "file_path": "string",
    "record_count": "bigint",
    "file_size_in_bytes": "bigint",
}

# Skip _SUCCESS markers, since the commit already marks a folder as complete. Spark's default
# timestamp type (INT96) has no statistics, which would prevent data skipping on time filters.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Approximate Parquet footer overhead per column, regardless of row count.
_FOOTER_BYTES_PER_COLUMN = 256

_FILE_NO = "_file_no"


class Rewrite(NamedTuple):
    """Active folders (``old``) and the uncommitted folders written to replace them (``new``)."""

    old: Folders
    new: Folders


class ParquetTable:
    """An unkeyed table that supports appends.

    Writes that pass a ``batch`` are skipped if it is already committed, which makes micro-batch
    retries idempotent.
    """

    def __init__(self, root: Location, commits: Commits, required: Sequence[str]):
        self.spark = root.spark
        self._root = root
        self._commits = commits
        self._required = required

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._scan(self._commits.latest().folders)

    def read_with_row_ids(self) -> DataFrame:
        """Read the current snapshot with a ``ROW_ID`` column that is unique even across duplicate rows."""
        return self.read().select("*", row_id())

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        return self._commits.latest().holds(batch)

    def notes(self) -> dict[str, int]:
        """Return the numeric metadata that writers have committed with their data."""
        return self._commits.latest().notes

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        """Append rows and set ``notes`` in one atomic commit. Columns not in the table schema are ignored."""
        if not self.holds(batch):
            self._swap(Rewrite({}, self._lay_out(self._conform(df))), batch, notes)

    def overwrite(self, df: DataFrame, notes: Mapping[str, int] | None = None) -> None:
        """Replace the whole table."""
        new_folders = self._lay_out(self._conform(df))
        self._commit(lambda latest: new_folders, None, notes)

    def delete(self, condition: str) -> None:
        """Delete the rows matching a SQL condition, rewriting only the affected folders."""
        folders = self._commits.latest().folders
        folder_col = F.regexp_extract(
            "_metadata.file_path", "(rows=[^/]+(/(day|range)=[^/]+)?)/[^/]+$", 1
        )
        matched = {
            name
            for (name,) in self._scan(folders)
            .where(condition)
            .select(folder_col)
            .distinct()
            .collect()
        }
        in_external = not matched.issubset(folders)
        affected = {
            name: folder
            for name, folder in folders.items()
            if name in matched or (in_external and _is_external(name))
        }
        if affected:
            self._swap(
                Rewrite(
                    affected,
                    self._lay_out(
                        self._scan(affected).where(f"({condition}) IS NOT TRUE")
                    ),
                )
            )

    def add_columns(self, columns: Mapping[str, str]) -> None:
        """Add columns to the schema without rewriting data. Existing rows read as null in the new columns."""
        existing = self._commits.latest().columns
        if any(existing.get(name, dtype) != dtype for name, dtype in columns.items()):
            raise ValueError(
                f"{self._root.uri} already has one of {list(columns)} with another type"
            )
        if columns.keys() - existing.keys():
            self._commits.update(
                lambda latest: replace(latest, columns={**latest.columns, **columns})
            )

    def files(self) -> DataFrame:
        """Return the path, record count and size of each active data file. No column data is read."""
        folders = self._commits.latest().folders
        if not folders:
            return create_local_dataframe(self.spark, [], FILE_COLUMNS)
        files_df = self.spark.read.load(
            self._uris(folders), "binaryFile", recursiveFileLookup=True
        )
        sizes_df = files_df.selectExpr(
            "_metadata.file_path", "length AS file_size_in_bytes"
        )
        counts_df = self._scan(folders).groupBy("_metadata.file_path").count()
        return sizes_df.join(counts_df, "file_path", "left").selectExpr(
            "file_path", "coalesce(count, 0) AS record_count", "file_size_in_bytes"
        )

    def file_count(self) -> int:
        """Return the number of active data files without listing them."""
        return sum(folder.files for folder in self._commits.latest().folders.values())

    def unused_folders(self) -> list[str]:
        """List folders the latest commit does not reference: superseded, orphaned, or still being written."""
        active = self._commits.latest().folders
        active_parents = {
            name.partition("/")[0]
            for name in active
            if "/" in name and not _is_external(name)
        }
        partitions = [
            f"{name}/{part}"
            for name in sorted(active_parents)
            for part in (self._root / name).names("*=*")
        ]
        top_level = [
            name for name in self._root.names("*=*") if name not in active_parents
        ]
        return self._uris(name for name in top_level + partitions if name not in active)

    def compact(self, target_bytes: int) -> None:
        """Compact small files into files of about ``target_bytes``. Safe to run alongside writers."""
        self.finish_compaction(self.start_compaction(target_bytes))

    def start_compaction(self, target_bytes: int) -> list[Rewrite]:
        """Rewrite small files into fewer files without committing them.

        Reads and sorts on all cores. New files cover disjoint ``sort_by`` ranges, except where a hot key is split.
        """
        latest = self._commits.latest()
        candidates = select_compaction_candidates(latest.folders, target_bytes)
        if not candidates:
            return []
        df = self._scan(candidates)
        file_count = self._files_needed(candidates, target_bytes)
        if latest.sort_by:
            return [
                Rewrite(candidates, self._write_sorted(df, latest.sort_by, file_count))
            ]
        return [Rewrite(candidates, self._write(df.repartition(file_count)))]

    def finish_compaction(self, rewrites: Sequence[Rewrite]) -> None:
        """Commit the rewrites. A rewrite is skipped if another job has replaced any of its source folders."""

        def apply_valid_rewrites(latest: Commit) -> Folders:
            valid = [
                rewrite
                for rewrite in rewrites
                if rewrite.old.keys() <= latest.folders.keys()
            ]
            return _apply_rewrites(latest.folders, valid)

        if rewrites:
            self._commit(apply_valid_rewrites)

    def _files_needed(self, folders: Folders, target_bytes: int) -> int:
        footer_bytes = _FOOTER_BYTES_PER_COLUMN * len(self._required)
        return max(
            1,
            math.ceil(
                sum(f.bytes - f.files * footer_bytes for f in folders.values())
                / target_bytes
            ),
        )

    def _uris(self, folders: Iterable[str]) -> list[str]:
        return [
            name if _is_external(name) else f"{self._root.uri}/{name}"
            for name in folders
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        columns = self._commits.latest().columns
        if not folders:
            return create_local_dataframe(self.spark, [], columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *self._uris(folders), recursiveFileLookup=True
        )

    def _conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast ``df`` to the table schema, using nulls for newer columns that the writer does not supply."""
        input_columns = {*df.columns, *self._required}
        columns = self._commits.latest().columns
        exprs = {
            name: f"`{name}`" if name in input_columns else "NULL" for name in columns
        }
        return df.selectExpr(
            *(
                f"cast({exprs[name]} AS {dtype}) AS `{name}`"
                for name, dtype in columns.items()
            ),
            *extra_exprs,
        )

    def _lay_out(self, df: DataFrame) -> Folders:
        """Write ``df`` to new folders using this table type's layout."""
        return self._write(df)

    def _write(self, df: DataFrame, partition_by: str | None = None) -> Folders:
        """Write ``df``, optionally partitioned by a column. Return the new folders, or none if ``df`` is empty."""
        name = f"rows={uuid.uuid4()}"
        observation = Observation()
        writer = df.observe(observation, F.expr("count(*) AS row_count")).write.options(
            **_WRITE_OPTIONS
        )
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.parquet((self._root / name).uri, partitionBy=partition_by)
        if not observation.get["row_count"]:
            return {}
        names = (
            [f"{name}/{part}" for part in (self._root / name).names("*=*")]
            if partition_by
            else [name]
        )
        return {name: Folder(*(self._root / name).usage()) for name in names}

    def _write_sorted(self, df: DataFrame, sort_by: str, file_count: int) -> Folders:
        tasks_per_file = math.ceil(get_sort_task_count(df) / file_count)
        partitioned_df = (
            df.select("*", row_id())
            .repartitionByRange(file_count * tasks_per_file, sort_by, ROW_ID)
            .drop(ROW_ID)
        )
        sorted_df = partitioned_df.sortWithinPartitions(sort_by)
        if tasks_per_file == 1:
            return self._write(sorted_df)
        numbered_df = sorted_df.withColumn(
            _FILE_NO, F.expr(f"spark_partition_id() div {tasks_per_file}")
        )
        return {
            name: folder
            for _, name, folder in self._write_pieces(numbered_df, _FILE_NO)
        }

    def _write_pieces(
        self, sorted_df: DataFrame, group_col: str
    ) -> list[tuple[int, str, Folder]]:
        """Concatenate sorted partitions into one file per ``group_col`` value. Return (value, name, folder) tuples."""
        schema = sorted_df.drop(group_col).schema

        @inheritable_thread_target(self.spark)
        def write_file(paths: Sequence[str]) -> Folders:
            return self._write(read_files_in_order(self.spark, paths, schema))

        # Apply the settings outside the pool so that no thread resets them while another is still writing.
        with (
            default_settings(self.spark, _WRITE_SETTINGS),
            staged_pieces(sorted_df, group_col) as staged_paths,
            ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool,
        ):
            results = zip(
                staged_paths, pool.map(write_file, staged_paths.values()), strict=True
            )
            return [
                (group_id, name, folder)
                for group_id, folders in results
                for name, folder in folders.items()
            ]

    def _swap(
        self,
        rewrite: Rewrite,
        batch: Batch | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        self._commit(lambda latest: self._swapped(latest, rewrite), batch, notes)

    def _swapped(self, latest: Commit, rewrite: Rewrite) -> Folders:
        if not rewrite.old.keys() <= latest.folders.keys():
            raise WriteConflict(
                f"another job rewrote the same files of {self._root.uri}"
            )
        return _apply_rewrites(latest.folders, [rewrite])

    def _commit(
        self,
        get_folders: Callable[[Commit], Folders],
        batch: Batch | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> None:
        def build_commit(latest: Commit) -> Commit:
            if latest.holds(batch):
                return latest
            return replace(
                latest,
                folders=get_folders(latest),
                batches=latest.batches
                | ({batch.writer: batch.number} if batch else {}),
                notes={**latest.notes, **(notes or {})},
            )

        self._commits.update(build_commit)


class DailyTable(ParquetTable):
    """A table partitioned by the UTC day of a timestamp column."""

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given day partitions. Other partitions are pruned without being listed."""
        return self._scan(
            _filter_by_days(self._commits.latest().folders, map(str, days))
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in ``df``, preserving other partitions and concurrent appends."""
        existing_folders = self._commits.latest().folders
        new_folders = self._lay_out(self._conform(df))
        self._swap(
            Rewrite(
                _filter_by_days(existing_folders, map(_day_of, new_folders)),
                new_folders,
            )
        )

    def revise_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the given day partitions with ``transform``, replacing exactly the folders that were read."""
        old_folders = _filter_by_days(self._commits.latest().folders, map(str, days))
        self._swap(
            Rewrite(
                old_folders,
                self._lay_out(self._conform(transform(self._scan(old_folders)))),
            )
        )

    def start_compaction(self, target_bytes: int) -> list[Rewrite]:
        """Stage rewrites of days with multiple small files. Spark's advisory partition size controls file splits."""
        candidates_per_day = [
            select_compaction_candidates(folders, target_bytes)
            for folders in _group_by_day(self._commits.latest().folders).values()
        ]
        candidates = {
            name: folder
            for folders in candidates_per_day
            for name, folder in folders.items()
        }
        compacted = (
            _group_by_day(self._lay_out(self._scan(candidates))) if candidates else {}
        )
        return [
            Rewrite(old_folders, compacted[day])
            for day, old_folders in _group_by_day(candidates).items()
        ]

    def _lay_out(self, df: DataFrame) -> Folders:
        dated_df = df.withColumn("day", utc_day(self._commits.latest().day_of))
        return self._write(dated_df.hint("rebalance", "day"), "day")


def has_small_files(folder: Folder, target_bytes: int) -> bool:
    return folder.bytes * 2 < folder.files * target_bytes


def select_compaction_candidates(folders: Folders, target_bytes: int) -> Folders:
    """Return the folders with small files, provided they contain more than one file in total."""
    candidates = {
        name: folder
        for name, folder in folders.items()
        if has_small_files(folder, target_bytes)
    }
    return candidates if sum(folder.files for folder in candidates.values()) > 1 else {}


def _is_external(name: str) -> bool:
    """Return whether ``name`` is a shallow-clone source's full URI rather than a path relative to the table root."""
    return ":" in name


def _apply_rewrites(folders: Folders, rewrites: Sequence[Rewrite]) -> Folders:
    replaced = {name for rewrite in rewrites for name in rewrite.old}
    added = {
        name: folder for rewrite in rewrites for name, folder in rewrite.new.items()
    }
    return {
        name: folder for name, folder in folders.items() if name not in replaced
    } | added


def _day_of(name: str) -> str:
    return name.rpartition("=")[2]


def _group_by_day(folders: Folders) -> dict[str, Folders]:
    groups = groupby(sorted(folders, key=_day_of), _day_of)
    return {day: {name: folders[name] for name in names} for day, names in groups}


def _filter_by_days(folders: Folders, days: Iterable[str]) -> Folders:
    selected_days = set(days)
    return {
        name: folder
        for name, folder in folders.items()
        if _day_of(name) in selected_days
    }

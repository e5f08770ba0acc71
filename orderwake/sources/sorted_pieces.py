"""Sort the rows of large output files in small range partitions.

Each file is written by a single task, and its rows take many times the file size in memory. To limit memory use,
all cores sort consecutive ranges into a staging folder, and the writer task only streams the sorted results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderwake.session import concurrent_writer_settings
from orderwake.sources.locations import Location, scratch_folder

# Session config for the approximate number of rows per sort task when writing a table's files.
ROWS_PER_SORT_SETTING = "spark.orderwake.rowsPerSort"
DEFAULT_ROWS_PER_SORT = 1_000_000


def get_sort_task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to sort ``df``. Counting a Parquet scan reads no column data."""
    rows_per_sort = int(
        df.sparkSession.conf.get(ROWS_PER_SORT_SETTING, str(DEFAULT_ROWS_PER_SORT))
    )
    return max(1, math.ceil(df.count() / rows_per_sort))


@contextmanager
def staged_pieces(pieces: DataFrame, label: str) -> Iterator[dict[int, list[str]]]:
    """Stage sorted partitions in a temporary folder and yield the ordered file paths for each ``label`` value."""
    with scratch_folder(pieces.sparkSession) as temp_folder:
        folder = temp_folder / "pieces"
        with concurrent_writer_settings(pieces.sparkSession):
            pieces.write.parquet(folder.uri, partitionBy=label)
        yield {
            int(name.rpartition("=")[2]): _list_sorted_files(folder / name)
            for name in folder.names(f"{label}=*")
        }


def read_files_in_order(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read files into one partition in the given order. A single scan would order the files by size."""
    return reduce(
        DataFrame.union, (spark.read.schema(schema).parquet(path) for path in paths)
    ).coalesce(1)


def _list_sorted_files(folder: Location) -> list[str]:
    names = sorted(folder.names("part-*"), key=lambda name: int(name.split("-")[1]))
    return [(folder / name).uri for name in names]

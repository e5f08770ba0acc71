"""Open a table by its location: a folder, or ``catalog:<catalog>.<namespace>.<table>``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwake.schemas import TableSpec, to_ddl
from orderwake.session import is_work_folder, fast_listing_settings
from orderwake.sources.catalog_tables import CatalogTable
from orderwake.sources.commits import Commit, Commits, Folder, Folders
from orderwake.sources.keyed_tables import KeyedTable
from orderwake.sources.locations import Location
from orderwake.sources.parquet_tables import DailyTable, ParquetTable

CATALOG_PREFIX = "catalog:"

# File systems where exactly one job succeeds when several race to create the same file.
ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "o3fs", "ofs", "swebhdfs", "viewfs", "webhdfs")

Table = ParquetTable | DailyTable | KeyedTable | CatalogTable


def open_table(
    spark: SparkSession, location: str, spec: TableSpec | None = None
) -> Table:
    """Open a table. If ``spec`` is given, use it to create a missing table or validate an existing one."""
    if location.startswith(CATALOG_PREFIX):
        name = location.removeprefix(CATALOG_PREFIX)
        return (
            CatalogTable.create(spark, name, spec)
            if spec
            else CatalogTable(spark, name)
        )
    return open_parquet_table(spark, location, spec)


def open_parquet_table(
    spark: SparkSession, location: str, spec: TableSpec | None = None
) -> ParquetTable:
    """Like ``open_table`` but path-based only, for jobs that need commit notes or tracking of upserted batches."""
    if location.startswith(CATALOG_PREFIX):
        raise ValueError(f"this job needs a table in a folder, not {location}")
    root = _validate_table_root(spark, location)
    commits = Commits(root)
    if commits.latest() is None:
        if spec is None:
            raise FileNotFoundError(f"no table at {location}")
        if root.names("[^_.]*"):
            raise FileExistsError(
                f"{location} holds other data; adopt that into a new location"
            )
        commits.publish(_build_initial_commit(spec, {}))
    latest = commits.latest()
    if spec and not _is_spec_compatible(spec, latest):
        raise ValueError(
            f"the table at {location} does not have the expected layout {spec}"
        )
    table_cls = (
        KeyedTable if latest.key else DailyTable if latest.day_of else ParquetTable
    )
    return table_cls(root, commits, required=list((spec or latest).columns))


def shallow_clone_table(
    spark: SparkSession, location: str, spec: TableSpec, source_path: str
) -> Table:
    """Create a table as a shallow clone of a Parquet file or folder, without copying any data.

    The source is never modified; all changes are written under ``location``. The source must stay
    in place and unchanged for as long as the table references it.
    """
    source = Location(spark, source_path)
    if spec.day_of or location.startswith(CATALOG_PREFIX):
        raise ValueError(
            "only unpartitioned folder tables can adopt a dataset; append it instead"
        )
    commits = Commits(_validate_table_root(spark, location))
    if not source.exists():
        raise FileNotFoundError(f"no dataset at {source_path}")
    with fast_listing_settings(spark):
        files = (
            spark.read.schema(to_ddl(spec.columns))
            .parquet(source_path, recursiveFileLookup=True)
            .inputFiles()
        )
    if not commits.publish(
        _build_initial_commit(
            spec, {source.qualified(): Folder(len(files), source.usage().bytes)}
        )
    ):
        raise FileExistsError(f"there is already a table at {location}")
    return open_table(spark, location, spec)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read an existing table as a DataFrame."""
    return open_table(spark, location).read()


def store(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a table with ``df``, creating the table if needed, and read it back."""
    table = open_table(df.sparkSession, location, TableSpec(dict(df.dtypes)))
    table.overwrite(df)
    return table.read()


def _validate_table_root(spark: SparkSession, location: str) -> Location:
    """Return the table root, raising if its file system lacks atomic rename.

    On an object store, concurrent jobs could overwrite each other's commits. A run's own work folder
    is exempt because it has a single writer.
    """
    root = Location(spark, location)
    if root.scheme() not in ATOMIC_RENAME_SCHEMES and not is_work_folder(
        spark, location
    ):
        raise ValueError(
            f"{location} lacks the atomic rename that a folder table needs; use {CATALOG_PREFIX}<name>"
        )
    return root


def _build_initial_commit(spec: TableSpec, folders: Folders) -> Commit:
    return Commit(
        dict(spec.columns), list(spec.key), spec.day_of, spec.sort_by, folders
    )


def _is_spec_compatible(spec: TableSpec, commit: Commit) -> bool:
    same_layout = (list(spec.key), spec.day_of) == (commit.key, commit.day_of)
    return same_layout and spec.columns.items() <= commit.columns.items()

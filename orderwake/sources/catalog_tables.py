"""Apache Iceberg catalog tables with the same operations as the Parquet tables.

The session needs the Iceberg runtime and a configured catalog. The catalog provides the atomic
commits, merges and file rewrites that ``parquet_tables`` has to implement itself.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.functions.files import ROW_ID
from orderwake.functions.times import DAY
from orderwake.schemas import TableSpec, to_ddl
from orderwake.sources.commits import Batch
from orderwake.sources.keyed_tables import UpsertCounts

_BATCH_PROPERTY = "orderwake-batch"


def build_create_statements(name: str, spec: TableSpec) -> list[str]:
    """Build the SQL to create a table and its namespace if they do not exist."""
    namespace, _, _ = name.rpartition(".")
    partition_clause = f" PARTITIONED BY (days({spec.day_of}))" if spec.day_of else ""
    table_ddl = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(spec.columns)}) USING iceberg{partition_clause}"
    return (
        [f"CREATE NAMESPACE IF NOT EXISTS {namespace}", table_ddl]
        if namespace
        else [table_ddl]
    )


def build_compaction_statement(name: str, target_bytes: int) -> str:
    """Build the SQL to compact the small files of a table named ``catalog.namespace.table``."""
    catalog, _, table = name.partition(".")
    options = f"map('target-file-size-bytes', '{target_bytes}')"
    return f"CALL {catalog}.system.rewrite_data_files(table => '{table}', options => {options})"


class CatalogTable:
    """An Iceberg catalog table. See ``parquet_tables`` for the semantics of each method.

    Appends record their batch tag in the snapshot, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        key: Sequence[str] = (),
        day_of: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self._key = key
        self._day_of = day_of

    @classmethod
    def create(cls, spark: SparkSession, name: str, spec: TableSpec) -> CatalogTable:
        for statement in build_create_statements(name, spec):
            spark.sql(statement)
        return cls(spark, name, spec.key, spec.day_of)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def read_with_row_ids(self) -> DataFrame:
        return self.read().selectExpr(
            "*", f"struct(xxhash64(_file) AS file, _pos AS position) AS {ROW_ID}"
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        return self._bounded(keys, keys.columns[0], "", "")

    def lookup_between(self, bounds: DataFrame) -> DataFrame:
        return self._bounded(bounds, self._key[0], "low.", "high.")

    def holds(self, batch: Batch | None) -> bool:
        if batch is None:
            return False
        self.spark.catalog.refreshTable(self.name)
        snapshots = self.spark.table(f"{self.name}.snapshots")
        return not snapshots.where(
            F.col("summary")[_BATCH_PROPERTY] == batch.tag
        ).isEmpty()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.holds(batch):
            write_options = (
                {f"snapshot-property.{_BATCH_PROPERTY}": batch.tag} if batch else {}
            )
            self._conform(df).write.options(**write_options).insertInto(self.name)

    def overwrite(self, df: DataFrame) -> None:
        self._conform(df).writeTo(self.name).overwrite(F.lit(True))

    def replace_days(self, df: DataFrame) -> None:
        self._conform(df).writeTo(self.name).overwritePartitions()

    def read_days(self, days: Collection[date]) -> DataFrame:
        return self.read().where(self._is_on(days))

    def revise_days(
        self, days: Collection[date], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite day partitions. To prevent data loss, the write fails if rows were added to them concurrently."""
        main_ref = self.spark.table(f"{self.name}.refs").where("name = 'main'").first()
        validation_options = (
            {"validate-from-snapshot-id": str(main_ref.snapshot_id)} if main_ref else {}
        )
        writer = self._conform(transform(self.read_days(days))).writeTo(self.name)
        writer.options(
            **{"isolation-level": "serializable"}, **validation_options
        ).overwrite(self._is_on(days))

    def delete(self, condition: str) -> None:
        self.spark.sql(f"DELETE FROM {self.name} WHERE {condition}")

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        delete: Column | None = None,
        guard: str | None = None,
    ) -> UpsertCounts:
        """Run one conditional MERGE, which reports no counts. It is idempotent, so ``batch`` is not recorded."""
        changes = df.withColumn(
            "_deletes", F.lit(False) if delete is None else delete.eqNullSafe(True)
        )
        merge_condition = " AND ".join(
            f"{self.name}.{name} <=> change.{name}" for name in self._key
        )
        is_delete = F.col("change._deletes")
        passes_guard = F.expr(
            f"change.{guard} >= {self.name}.{guard}" if guard else "true"
        )
        assignments = {
            name: F.col(f"change.{name}")
            for name in self.read().columns
            if name in df.columns
        }
        merge = changes.alias("change").mergeInto(self.name, F.expr(merge_condition))
        merge = merge.whenMatched(passes_guard & is_delete).delete()
        merge = merge.whenMatched(passes_guard).update(assignments)
        merge.whenNotMatched(~is_delete).insert(assignments).merge()
        return UpsertCounts()

    def add_columns(self, columns: Mapping[str, str]) -> None:
        existing_columns = self.read().columns
        missing_columns = {
            name: data_type
            for name, data_type in columns.items()
            if name not in existing_columns
        }
        if missing_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(missing_columns)})"
            )

    def files(self) -> DataFrame:
        return self.spark.table(f"{self.name}.files").select(
            "file_path", "record_count", "file_size_in_bytes"
        )

    def file_count(self) -> int:
        return self.files().count()

    def compact(self, target_bytes: int) -> None:
        self.spark.sql(build_compaction_statement(self.name, target_bytes))

    def _is_on(self, days: Collection[date]) -> Column:
        time_col = self._day_of
        predicates = (
            f"{time_col} >= '{day}T00:00:00Z' AND {time_col} < '{day + DAY}T00:00:00Z'"
            for day in days
        )
        return F.expr(" OR ".join(["false", *predicates]))

    def _bounded(
        self, keys: DataFrame, column: str, low_prefix: str, high_prefix: str
    ) -> DataFrame:
        """Read rows between the min and max key, plus null keys. The filter lets the catalog prune files."""
        min_key, max_key = keys.agg(
            F.min(low_prefix + column), F.max(high_prefix + column)
        ).first()
        return self.read().where(
            F.col(column).between(min_key, max_key) | F.isnull(column)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(self.read().schema)

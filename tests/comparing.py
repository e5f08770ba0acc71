"""Compare Spark results with each other and with DuckDB, ignoring row order."""

from __future__ import annotations

import importlib
import importlib.util
import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderwake.plans.index import Plan

TABLES = ("orders_raw", "orders_bronze", "orders_current", "orders_dlq", "data_files")

# These columns depend on wall-clock time or compression, so the reference SQL may omit them.
COLUMNS_NOT_IN_SQL = {
    "ingest_time",
    "updated_at",
    "letter",
    "bronze_append_sec",
    "merge_sec",
    "total_sec",
    "file_count",
    "total_bytes",
}


def get_reference_sql(plan: Plan) -> str | None:
    """Return a plan's reference SQL, or None if it has no companion ``_sql`` module."""
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), plan.__name__.upper())


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return plain(pa.table(connection.sql(sql)))


def plain(table: pa.Table) -> pa.Table:
    """Normalize the schema to nullable columns and naive UTC timestamps."""
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes)))


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = plain(result.toArrow()) if isinstance(result, DataFrame) else result
    records = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(result: pa.Table, sql: str, data_dir: Path | str) -> None:
    actual, expected = plain(result), run_sql(sql, data_dir)
    extra_columns = [
        name for name in actual.column_names if name not in expected.column_names
    ]
    assert COLUMNS_NOT_IN_SQL.issuperset(extra_columns), extra_columns
    actual = actual.drop_columns(extra_columns)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(rows(actual), rows(expected))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted


def physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the highest peak execution memory of any of its tasks, in bytes."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    task_lists = [
        scala_sc.statusStore().taskList(stage_id, 0, 10_000)
        for job in jobs
        for stage_id in job.stageIds
    ]
    tasks = [
        task_list.apply(index)
        for task_list in task_lists
        for index in range(task_list.size())
    ]
    return max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and unset them on exit. Previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)

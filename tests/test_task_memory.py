"""Peak task memory for file layout and compaction must not grow with table size. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderwake.plans.feeding import Deliveries, write_hourly_files
from orderwake.schemas import TableSpec
from orderwake.session import get_shared_folder
from orderwake.sources.locations import Location
from orderwake.sources.sorted_pieces import ROWS_PER_SORT_SETTING
from orderwake.sources.tables import shallow_clone_table, open_table
from tests.comparing import measure_peak_task_memory, rows, settings

COLUMNS = {"id": "bigint", "text": "string", "time": "timestamp"}
SORTED = TableSpec(COLUMNS, sort_by="id")
KEYED = TableSpec(COLUMNS, key=("id",))
MIB = 1024 * 1024

# Spark allocates memory in pages of up to 64 MiB, even when a task sorts only a few rows.
SMALL_SORT_MEMORY_BYTES = 80 * MIB


def create_wide_rows_df(spark, num_rows):
    """Generate rows that use about 4 KB each in memory but compress well on disk."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "repeat('x', 4000) AS text", "timestamp_seconds(3600 * (id % 8)) AS time"
    )


@pytest.mark.parametrize("spec", [SORTED, KEYED])
def test_compaction_does_not_sort_entire_file_in_one_task(spark, place, spec):
    create_wide_rows_df(spark, 40_000).write.parquet(place("plain"))
    table = shallow_clone_table(spark, place("t"), spec, place("plain"))
    with settings(spark, {ROWS_PER_SORT_SETTING: "5000"}):
        assert (
            measure_peak_task_memory(spark, lambda: table.compact(512 * MIB))
            < SMALL_SORT_MEMORY_BYTES
        )
    assert rows(table.files(), "record_count") == [(40_000,)]


@pytest.mark.parametrize(
    ("spec", "key"),
    [(SORTED, "if(id % 2 = 0, 7, nullif(id, 5))"), (KEYED, "nullif(id, 5)")],
)
def test_chunked_compaction_sorts_globally_and_preserves_all_rows(
    spark, place, spec, key
):
    input_df = spark.range(20_000).selectExpr(
        f"{key} AS id", "md5(string(id)) AS text", "timestamp(NULL) AS time"
    )
    input_df.repartition(30).write.parquet(place("plain"))
    table = shallow_clone_table(spark, place("t"), spec, place("plain"))
    scratch_dir = Path(get_shared_folder(spark))
    initial_scratch_paths = set(scratch_dir.iterdir())
    with settings(spark, {ROWS_PER_SORT_SETTING: "1500"}):
        table.compact(200_000)

    ids_per_file = [
        pq.ParquetFile(uri.removeprefix("file://")).read()["id"]
        for uri in table.read().inputFiles()
    ]
    ids = [
        record_id
        for file_ids in sorted(
            file_ids.fill_null(-1).to_pylist() for file_ids in ids_per_file
        )
        for record_id in file_ids
    ]
    assert len(ids_per_file) == 4
    assert ids == sorted(ids)
    assert rows(table.read()) == rows(input_df)
    assert set(scratch_dir.iterdir()) == initial_scratch_paths


def test_hourly_write_scales_task_count_with_row_count(spark, place, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    with settings(spark, {ROWS_PER_SORT_SETTING: "5000"}):
        peak_bytes = measure_peak_task_memory(
            spark,
            lambda: write_hourly_files(
                create_wide_rows_df(spark, 40_000), "time", SORTED, place("t")
            ),
        )
    assert peak_bytes < SMALL_SORT_MEMORY_BYTES
    assert rows(open_table(spark, place("t")).files(), "record_count") == [(5_000,)] * 8


def test_messages_are_partitioned_by_day_with_bounded_memory(spark, place):
    messages_df = (
        create_wide_rows_df(spark, 40_000)
        .selectExpr("text", "timestamp_seconds(86400 * (id % 2)) AS broker_time")
        .coalesce(1)
    )
    feeder = Deliveries(
        messages_df, Location(spark, place("deliveries")), place("progress")
    )
    days = []
    assert (
        measure_peak_task_memory(spark, lambda: days.extend(feeder.daily()))
        < SMALL_SORT_MEMORY_BYTES
    )
    assert days == ["1970-01-01", "1970-01-02"]
    assert [
        spark.read.parquet(f"{feeder.subscription.source}/{day}").count()
        for day in days
    ] == [20_000] * 2


def test_chunked_compaction_from_another_session_preserves_concurrent_upsert(
    spark, place
):
    create_wide_rows_df(spark, 40_000).write.parquet(place("plain"))
    table = shallow_clone_table(spark, place("t"), KEYED, place("plain"))
    other_session = spark.newSession()
    other_session.conf.set(ROWS_PER_SORT_SETTING, "5000")
    compactor = open_table(other_session, place("t"))
    rewrites = []
    assert (
        measure_peak_task_memory(
            spark, lambda: rewrites.extend(compactor.start_compaction(512 * MIB))
        )
        < SMALL_SORT_MEMORY_BYTES
    )
    assert table.upsert(
        create_wide_rows_df(spark, 2).withColumn("text", F.lit("new")),
        delete=F.expr("id = 0"),
    ) == (0, 1, 1)
    compactor.finish_compaction(rewrites)
    assert rows(table.read().where("id < 2"), "id", "text") == [(1, "new")]
    assert table.read().count() == 39_999

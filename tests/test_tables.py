"""Tests for Parquet tables: atomic and idempotent writes, upserts, daily partitions and compaction."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from orderwake.jobs.daily import maintain_tables
from orderwake.operators.files import file_totals
from orderwake.schemas import TableSpec
from orderwake.sources.key_ranges import ROWS_PER_RANGE_SETTING
from orderwake.sources.locations import Location
from orderwake.sources.tables import shallow_clone_table, open_table, read_table
from tests.building import at, make_dataframe
from tests.comparing import physical_plan, rows, settings

UNKEYED_SPEC = TableSpec({"id": "bigint", "text": "string"})
KEYED_SPEC = TableSpec(UNKEYED_SPEC.columns, key=("id",))
DAILY_PARTITIONED_SPEC = TableSpec(
    {"time": "timestamp", "text": "string"}, day_of="time"
)
MIB = 1024 * 1024


def create_id_text_df(spark, *records):
    return make_dataframe(
        spark,
        [{"id": record_id, "text": text} for record_id, text in records],
        UNKEYED_SPEC.columns,
    )


def create_incompressible_df(spark, num_rows, files=1):
    """Generate rows that compress poorly, about 35 bytes each."""
    return spark.range(num_rows, numPartitions=files).selectExpr(
        "id", "md5(string(id)) AS text"
    )


def test_new_table_is_empty_and_has_no_files(spark, place):
    table = open_table(spark, place("t"), UNKEYED_SPEC)
    table.append(create_id_text_df(spark))
    assert table.read().dtypes == list(UNKEYED_SPEC.columns.items())
    assert rows(file_totals(table.files())) == [(0, None, None)]


def test_open_table_validates_location_and_spec(spark, place):
    with pytest.raises(FileNotFoundError):
        open_table(spark, place("t"))
    open_table(spark, place("t"), UNKEYED_SPEC)
    with pytest.raises(ValueError, match="layout"):
        open_table(spark, place("t"), KEYED_SPEC)
    create_id_text_df(spark, (1, "a")).write.parquet(place("plain"))
    with pytest.raises(FileExistsError):
        open_table(spark, place("plain"), UNKEYED_SPEC)


def test_failed_write_is_not_visible_to_readers(spark, place):
    table = open_table(spark, place("t"), UNKEYED_SPEC)
    table.append(create_id_text_df(spark, (1, "a")))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            create_incompressible_df(spark, 100, files=4).withColumn(
                "text", F.expr("if(id = 99, raise_error('x'), text)")
            )
        )
    assert rows(table.read()) == [(1, "a")]


def test_concurrent_appends_are_all_committed(spark, place):
    def append_record(record_id):
        open_table(spark, place("t"), UNKEYED_SPEC).append(
            create_id_text_df(spark, (record_id, "x"))
        )

    open_table(spark, place("t"), UNKEYED_SPEC)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append_record, range(12)))
    assert rows(read_table(spark, place("t")), "id") == [
        (record_id,) for record_id in range(12)
    ]


def test_shallow_clone_leaves_source_files_unchanged(spark, place):
    create_id_text_df(spark, (1, "a"), (2, "b")).write.parquet(place("plain"))
    original_contents = {
        path: path.read_bytes() for path in Path(place("plain")).iterdir()
    }
    table = shallow_clone_table(spark, place("t"), KEYED_SPEC, place("plain"))
    table.upsert(create_id_text_df(spark, (2, "c")))
    table.compact(MIB)
    assert rows(table.read()) == [(1, "a"), (2, "c")]
    assert {
        path: path.read_bytes() for path in Path(place("plain")).iterdir()
    } == original_contents
    with pytest.raises(FileExistsError):
        shallow_clone_table(spark, place("t"), KEYED_SPEC, place("plain"))


def test_add_columns_is_metadata_only_and_compatible_with_old_writers(spark, place):
    old_schema_writer = open_table(spark, place("t"), UNKEYED_SPEC)
    table = open_table(spark, place("t"), UNKEYED_SPEC)
    old_schema_writer.append(create_id_text_df(spark, (1, "a")))
    files = rows(table.files())
    table.add_columns({"extra": "string"})
    assert rows(table.files()) == files
    table.append(create_id_text_df(spark, (2, "b")).withColumn("extra", F.lit("x")))
    old_schema_writer.append(create_id_text_df(spark, (3, "c")))
    old_schema_writer.compact(MIB)
    assert rows(table.read()) == [(1, "a", None), (2, "b", "x"), (3, "c", None)]
    with pytest.raises(ValueError, match="another type"):
        table.add_columns({"extra": "bigint"})


def test_upserts_update_delete_and_reinsert_rows(spark, place):
    table = open_table(spark, place("t"), KEYED_SPEC)
    table.overwrite(
        create_id_text_df(spark, (1, "a"), (2, "b"), (3, "c"), (None, "n"), (5, "e"))
    )
    table.upsert(
        create_id_text_df(spark, (1, None), (2, "gone"), (3, "gone"), (None, "m")),
        delete=F.expr("text <=> 'gone'"),
    )
    table.upsert(create_id_text_df(spark, (3, "back"), (4, "d")))
    expected = [(None, "m"), (1, None), (3, "back"), (4, "d"), (5, "e")]
    assert rows(table.read()) == expected
    assert (
        rows(
            table.lookup(
                create_id_text_df(spark, (None, ""), (1, ""), (2, ""), (3, ""))
            )
        )[:3]
        == expected[:3]
    )
    table.compact(MIB)
    assert rows(table.read()) == expected
    assert rows(table.files(), "record_count") == [(5,)]


@pytest.fixture
def ranged(spark, place):
    """Yield a keyed table of 20,000 rows split into about 20 key ranges."""
    with settings(
        spark,
        {ROWS_PER_RANGE_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        table = open_table(spark, place("t"), KEYED_SPEC)
        table.overwrite(create_incompressible_df(spark, 20_000))
        yield table


def test_upsert_does_not_read_or_rewrite_unaffected_key_ranges(spark, ranged):
    changes_df = create_id_text_df(spark, (1, "x"), (2, "gone"), (50_000, "y"))
    expected = dict(rows(ranged.read()))
    unaffected_files = set(ranged.read().inputFiles()) - set(
        ranged.lookup(changes_df).inputFiles()
    )
    assert len(unaffected_files) == ranged.file_count() - 2 > 10
    original_contents = {
        path: path.read_bytes()
        for path in (Path(uri.removeprefix("file://")) for uri in unaffected_files)
    }
    for path in original_contents:
        path.write_bytes(b"made unreadable for the length of the upsert")
    assert ranged.upsert(changes_df, delete=F.expr("text = 'gone'")) == (1, 1, 1)
    for path, content in original_contents.items():
        path.write_bytes(content)

    del expected[2]
    assert dict(rows(ranged.read())) == expected | {1: "x", 50_000: "y"}
    assert unaffected_files < set(ranged.read().inputFiles())
    assert "Exchange" not in physical_plan(ranged.read())


@pytest.mark.parametrize("target_bytes", [1, 200_000, 512 * MIB])
def test_maintenance_counts_only_live_rows_at_any_target_file_size(
    spark, place, ranged, target_bytes
):
    ranged.upsert(
        create_incompressible_df(spark, 80).withColumn("id", F.col("id") * 200),
        delete=F.expr("id < 6000"),
    )
    expected = rows(ranged.read())
    ((_, _, file_count, total_rows, total_bytes),) = rows(
        maintain_tables(spark, {"t": place("t")}, target_bytes)
    )
    assert total_rows == len(expected) == 20_000 - 30
    assert file_count <= 1 + 4 * total_bytes / target_bytes
    ranged.upsert(create_id_text_df(spark, *expected[::999]))
    assert rows(ranged.read()) == expected


def test_random_upserts_on_edge_case_keys_match_reference_dict(spark, place):
    spec = TableSpec(
        {"time": "timestamp", "text": "string", "value": "bigint"}, key=("time", "text")
    )
    texts, rng, expected = (
        [None, "", "a", "A", "é", "\U0001f600", "\uffff", '"\\'],
        random.Random(0),
        {},
    )
    keys = [
        (time, text) for time in (None, at(-2e9), at(0), at(1e-6)) for text in texts
    ]
    table = open_table(spark, place("t"), spec)
    with settings(spark, {ROWS_PER_RANGE_SETTING: "3"}):
        for step in range(6):
            changes = {key: rng.randrange(3) for key in rng.sample(keys, 12)}
            changes_df = make_dataframe(
                spark,
                [dict(zip(spec.columns, (*key, n))) for key, n in changes.items()],
                spec.columns,
            )
            table.upsert(changes_df, delete=F.expr("value = 0"))
            expected = {
                key: value for key, value in (expected | changes).items() if value
            }
            if step == 3:
                table.compact(3000)
    expected_records = [
        dict(zip(spec.columns, (*key, value))) for key, value in expected.items()
    ]
    assert rows(table.read()) == rows(
        make_dataframe(spark, expected_records, spec.columns)
    )


def test_upsert_retries_after_conflict_with_concurrent_compaction(spark, place, ranged):
    original_write = ranged._write
    compactor = open_table(spark, place("t"))

    def compact_then_write(*args):
        compactor.compact(512 * MIB)
        return original_write(*args)

    ranged._write = compact_then_write
    assert ranged.upsert(create_id_text_df(spark, (7, "new"))) == (0, 1, 0)
    assert rows(compactor.read().where("id = 7")) == [(7, "new")]
    assert compactor.read().count() == 20_000


@pytest.mark.parametrize(
    "spec", [TableSpec(UNKEYED_SPEC.columns, sort_by="id"), KEYED_SPEC]
)
def test_small_files_are_compacted_into_disjoint_ranges(spark, place, spec):
    create_incompressible_df(spark, 20_000).repartition(30).write.parquet(
        place("plain")
    )
    table = shallow_clone_table(spark, place("t"), spec, place("plain"))
    table.compact(200_000)
    bounds = rows(
        table.read()
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .drop("file_path")
    )
    assert len(bounds) == 4
    assert [min_id for min_id, _ in bounds] + [20_000] == [0] + [
        max_id + 1 for _, max_id in bounds
    ]


def test_delete_rewrites_only_directories_with_matching_rows(spark, place):
    create_id_text_df(spark, (1, "a"), (2, None)).write.parquet(place("plain"))
    table = shallow_clone_table(spark, place("t"), UNKEYED_SPEC, place("plain"))
    table.append(create_id_text_df(spark, (3, "b")))
    unaffected_files = {file for file in table.read().inputFiles() if "rows=" in file}
    table.append(create_id_text_df(spark, (4, "a"), (5, "c")))
    table.delete("text = 'a'")
    assert rows(table.read(), "id") == [(2,), (3,), (5,)]
    assert unaffected_files < set(table.read().inputFiles())


def test_open_table_makes_few_filesystem_calls_after_many_commits(
    spark, place, monkeypatch
):
    open_table(spark, place("t"), UNKEYED_SPEC)
    first_commit_path = Path(place("t"), "_commits", f"{0:012d}.json")
    for version in range(1, 2001):
        commit_json = first_commit_path.read_text().replace(
            '"version": 0', f'"version": {version}'
        )
        first_commit_path.with_stem(f"{version:012d}").write_text(
            commit_json.replace('"notes": {}', f'"notes": {{"last": {version}}}')
        )
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "names")
    assert open_table(spark, place("t")).notes() == {"last": 2000}
    assert len(exists_calls) < 30


@pytest.mark.parametrize("scheme", ["s3a", "gs", "wasbs"])
def test_path_based_table_on_object_store_is_rejected(spark, scheme):
    with pytest.raises(ValueError, match="use catalog:"):
        open_table(spark, f"{scheme}://bucket.example/state", KEYED_SPEC)


def test_replace_days_overwrites_only_matching_partitions(spark, place):
    def create_hourly_df(text, *hours):
        return make_dataframe(
            spark,
            [{"time": at(3600 * hour), "text": text} for hour in hours],
            DAILY_PARTITIONED_SPEC.columns,
        )

    table = open_table(spark, place("t"), DAILY_PARTITIONED_SPEC)
    table.append(create_hourly_df("old", 0, 23, 24, 48))
    table.replace_days(create_hourly_df("new", 25))
    rows_by_day = [
        rows(table.read_days([date(2025, 3, day)]), "text") for day in (17, 18, 19)
    ]
    assert rows_by_day == [[("old",), ("old",)], [("new",)], [("old",)]]
    assert sorted(
        Path(path).parent.name for (path,) in rows(table.files(), "file_path")
    ) == [f"day=2025-03-{day}" for day in (17, 18, 19)]


def test_compaction_rewrites_only_partitions_with_multiple_files(spark, place):
    table = open_table(spark, place("t"), DAILY_PARTITIONED_SPEC)
    for hour in (0, 1, 24):
        table.append(
            make_dataframe(
                spark,
                [{"time": at(3600 * hour), "text": "x"}],
                DAILY_PARTITIONED_SPEC.columns,
            )
        )
    expected, (single_file,) = rows(table.read()), rows(
        table.files().where("file_path LIKE '%03-18%'")
    )
    table.compact(MIB)
    assert rows(table.read()) == expected
    assert single_file in rows(table.files())
    assert table.files().count() == 2


def test_compaction_merges_small_files_and_skips_files_near_target_size(spark, place):
    target_bytes = 200_000
    table = open_table(spark, place("t"), UNKEYED_SPEC)
    table.append(create_incompressible_df(spark, 5_000))
    (large_file,) = rows(table.files())
    table.append(create_incompressible_df(spark, 20_000, files=40))
    expected = rows(table.read())
    table.compact(target_bytes)
    files = rows(table.files())
    assert rows(table.read()) == expected
    assert large_file in files
    assert all(target_bytes / 2 < size < target_bytes * 1.5 for _, _, size in files)
    assert len(table.unused_folders()) == 1
    table.compact(target_bytes)
    assert rows(table.files()) == files


@pytest.mark.parametrize("spec", [UNKEYED_SPEC, KEYED_SPEC])
def test_reads_are_consistent_throughout_compaction(spark, place, spec):
    table = open_table(spark, place("t"), spec)
    concurrent_writer = open_table(spark, place("t"), spec)
    write = concurrent_writer.upsert if spec.key else concurrent_writer.append
    with settings(spark, {ROWS_PER_RANGE_SETTING: "1"}):
        write(create_id_text_df(spark, (1, "a")))
        write(create_id_text_df(spark, (2, "b")))
    snapshot_df = table.read()

    rewrites = table.start_compaction(MIB)
    assert [len(rewrite.old) for rewrite in rewrites] == [2]
    write(create_id_text_df(spark, (2, "c")))
    expected = [(1, "a"), (2, "c")] if spec.key else [(1, "a"), (2, "b"), (2, "c")]
    assert rows(concurrent_writer.read()) == expected
    for writer in (table, concurrent_writer):
        writer.finish_compaction(rewrites)
        assert rows(concurrent_writer.read()) == expected
    assert rows(snapshot_df) == [(1, "a"), (2, "b")]

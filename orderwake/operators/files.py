"""Reports and plans built from file metadata, one row per data file. No data file is opened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.operators.hot_keys import with_key_totals
from orderwake.operators.slices import slice_large_groups, sum_preceding


def file_totals(files: DataFrame, *group_columns: str) -> DataFrame:
    """Return the file count, total rows and total bytes, per group or overall."""
    return files.groupBy(*group_columns).agg(
        F.expr("count(*) AS file_count"),
        F.expr("sum(record_count) AS total_rows"),
        F.expr("sum(file_size_in_bytes) AS total_bytes"),
    )


def plan_compaction_groups(files: DataFrame, target_bytes: int) -> DataFrame:
    """Pack each table's small files, in commit order, into groups of about ``target_bytes``.

    Single-file groups need no rewrite and are excluded.
    """
    small_files = files.where(f"file_size_in_bytes < {target_bytes}")
    with_running_bytes = slice_large_groups(
        small_files, ["table_name"], ["committed_at", "file_path"]
    ).scan(bytes_before=sum_preceding("file_size_in_bytes"))
    with_group_totals = with_key_totals(
        with_running_bytes.selectExpr(
            "*",
            f"struct(table_name, bytes_before div {target_bytes} AS group_no) AS rewrite",
        ),
        "rewrite",
        group_files=F.count("*"),
        group_rows=F.sum("record_count"),
        group_bytes=F.sum("file_size_in_bytes"),
    )
    return with_group_totals.where("group_files > 1").select(
        "file_path", "rewrite.*", "group_files", "group_rows", "group_bytes"
    )


def count_orders_within_bounds(files: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the ``orders``, which must be distinct, within each file's min/max order id bounds.

    File ranges overlap, so a range join could degrade into a Cartesian product. Instead, order ids and
    bounds are sorted together, and each file's count is the difference between the ranks of its bounds.
    """
    valid_ranges = files.where("min_order_id <= max_order_id")
    bounds = valid_ranges.selectExpr(
        "file_path", "stack(2, min_order_id, -1, max_order_id, 1) AS (order_id, side)"
    )
    bounds_and_orders = bounds.unionByName(
        orders.selectExpr("order_id", "0 AS side"), allowMissingColumns=True
    )
    ranked = slice_large_groups(
        bounds_and_orders, [], ["order_id", "side", "file_path"]
    ).scan(orders_before=sum_preceding(F.expr("bigint(side = 0)")))
    counts = (
        ranked.where("side <> 0")
        .groupBy("file_path")
        .agg(F.expr("sum(side * orders_before) AS inside"))
    )
    return files.join(counts, "file_path", "left").selectExpr(
        "file_path",
        "record_count",
        "file_size_in_bytes",
        "coalesce(inside, 0) AS pending_orders",
        "(inside > 0) IS TRUE AS must_read",
    )

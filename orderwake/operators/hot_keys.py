"""Joins and per-key aggregates for skewed data, where one key may account for a large share of rows.

Rows with non-hot keys are shuffled by key as usual. Rows with hot keys stay distributed as in their
input partitions, and the values for those few keys are attached with a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwake.operators.slices import MIN_SAMPLES, key_fingerprint_sql, rows_per_slice

# Cap the number of hot keys to bound the broadcast size. Any key beyond the cap holds less than
# about 1 / MAX_HOT_KEYS of the rows, which a regular shuffle can handle.
MAX_HOT_KEYS = 4_096


def build_hot_key_predicate(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot values of ``key``, which may include null, or None if there are none.

    Triggers one Spark job to sample the key column. The selection only affects load balancing, not results.
    """
    fingerprint_sql = key_fingerprint_sql(df, [key])
    sample_counts = (
        df.selectExpr(f"{fingerprint_sql} AS tag")
        .sample(1 / rows_per_slice(df), seed=0)
        .groupBy("tag")
        .count()
    )
    hot_keys = (
        sample_counts.where(f"count >= {MIN_SAMPLES}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    literals = ", ".join(f"{row.tag}L" for row in hot_keys if row.tag is not None)
    conditions = (
        [f"({fingerprint_sql} IS NOT NULL AND {fingerprint_sql} IN ({literals}))"]
        if literals
        else []
    )
    conditions += [f"{fingerprint_sql} IS NULL" for row in hot_keys if row.tag is None]
    return F.expr(" OR ".join(conditions)) if conditions else None


def left_join_skewed(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join ``lookup``, which must have at most one row per key, using a broadcast join for hot keys."""
    is_hot = build_hot_key_predicate(df, join_key)
    if is_hot is None:
        return df.join(lookup, join_key, "left")
    joined_hot_rows = df.where(is_hot).join(
        F.broadcast(lookup.where(is_hot)), join_key, "left"
    )
    return df.where(~is_hot).join(lookup, join_key, "left").unionByName(joined_hot_rows)


def with_key_totals(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to every row. The key must not be null.

    The input is read once, and hot-key rows are read a second time to compute their aggregates.
    """
    is_hot = build_hot_key_predicate(df, key)
    if is_hot is None:
        return df.withColumns(
            {
                name: agg_expr.over(Window.partitionBy(key))
                for name, agg_expr in aggregates.items()
            }
        )
    totals_struct = F.struct(
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
    )
    hot_key_totals = df.where(is_hot).groupBy(key).agg(totals_struct.alias("_hot"))
    salted = df.withColumn("_part", F.when(is_hot, F.spark_partition_id())).repartition(
        key, "_part"
    )
    salted_window = Window.partitionBy(key, "_part")
    totals = {
        name: F.when(is_hot, F.col("_hot")[name]).otherwise(
            agg_expr.over(salted_window)
        )
        for name, agg_expr in aggregates.items()
    }
    return (
        salted.join(F.broadcast(hot_key_totals), key, "left")
        .withColumns(totals)
        .drop("_hot", "_part")
    )

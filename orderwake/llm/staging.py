"""Staging of intermediate tables in the shared directory, and a salted join for skewed keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.session import default_settings, new_work_folder
from orderwake.sources.locations import scratch_folder

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once a table is written. Skewed joins are split even if that adds a shuffle.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory (under the shared directory by default) and read them back."""
    spark = rows.sparkSession
    folder = folder or new_work_folder(spark)
    with default_settings(spark, WRITE_SETTINGS):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the ``with`` block exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: stored(rows, (folder / uuid.uuid4().hex).uri)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for(total: int | None, max_per_partition: int) -> int:
    """Return the number of partitions needed for ``total`` items, with a minimum of one."""
    return max(1, -(-(total or 0) // max_per_partition))


def salt(spark: SparkSession, *salt_cols: str) -> Column:
    """Return a salt column that spreads each key's rows over as many groups as there are shuffle partitions."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(shuffle_partitions(spark))).cast("int")


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, salting the keys to avoid skew. ``lookup`` must have one row per key.

    Each lookup row is replicated once per salt value present for its key, so replication is concentrated on hot keys.
    """
    salted = rows.withColumn("lookup_salt", salt(rows.sparkSession, *salt_cols))
    replicated_lookup = (
        salted.select(*join_keys, "lookup_salt")
        .distinct()
        .join(lookup, list(join_keys))
    )
    return salted.join(replicated_lookup, [*join_keys, "lookup_salt"], "left").drop(
        "lookup_salt"
    )

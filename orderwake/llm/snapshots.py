"""Immutable snapshots of a batch's distinct texts, used to deduplicate later batches.

A snapshot directory contains the texts, bucketed by digest, and binary fuse filters over the digests. A later batch
probes the filters with digests only. Candidate matches are then joined to the bucketed texts, which are read in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.llm.fuse_filter import FuseFilter
from orderwake.llm.selection import text_sha256
from orderwake.llm.staging import (
    WRITE_SETTINGS,
    num_partitions_for,
    shuffle_partitions,
    stored,
)
from orderwake.llm.tasks import select_id_and_text
from orderwake.session import default_settings
from orderwake.sources.locations import Location
from orderwake.sources.shipping import ship_package

# Target number of digests per task when building or probing a filter.
KEYS_PER_TASK = 1_000_000

_TEXTS = "text_sha256 string, keep_id long, copies long, text string"
_FILTERS = "shard long, seed long, segment_length long, cells binary"


@dataclass(frozen=True)
class DedupSnapshot:
    spark: SparkSession
    folder: str
    distinct_texts: int
    buckets: int
    shards: int

    @classmethod
    def write(cls, docs: DataFrame, folder: str) -> DedupSnapshot:
        """Deduplicate ``(doc_id, text)`` rows by text and write the snapshot to a new directory.

        Partial aggregation runs before the shuffle, so a large duplicate group shuffles only one row per task.
        Texts with the same digest are compared byte for byte, and the write fails on a hash collision.
        """
        spark = docs.sparkSession
        num_buckets = shuffle_partitions(docs.sparkSession)
        folder = Location(spark, folder).qualified()
        groups = select_id_and_text(docs).groupBy(text_sha256().alias("text_sha256"))
        variants = F.collect_set("text")
        text = F.when(F.size(variants) == 1, variants[0]).otherwise(
            F.raise_error("different texts share a SHA-256")
        )
        deduplicated = groups.agg(
            F.max("doc_id").alias("keep_id"),
            F.count("*").alias("copies"),
            text.alias("text"),
        )
        with _temporary_table_name(spark) as table_name, default_settings(
            spark, WRITE_SETTINGS
        ):
            deduplicated.write.bucketBy(num_buckets, "text_sha256").saveAsTable(
                table_name, "parquet", path=f"{folder}/texts"
            )

        digests = (
            spark.read.schema(_TEXTS)
            .parquet(f"{folder}/texts")
            .select(_filter_key().alias("key"))
        )
        count = digests.count()
        metadata = {
            "distinct_texts": count,
            "buckets": num_buckets,
            "shards": max(num_buckets, num_partitions_for(count, KEYS_PER_TASK)),
        }
        ship_package(spark)
        sharded = digests.withColumn("shard", F.pmod("key", F.lit(metadata["shards"])))
        stored(
            sharded.groupBy("shard").applyInArrow(_build_filter, _FILTERS),
            f"{folder}/filters",
        )
        (Location(spark, folder) / "snapshot.json").create_text(json.dumps(metadata))
        return cls(spark, folder, **metadata)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DedupSnapshot:
        """Open an existing snapshot. The metadata file is written last, so an incomplete snapshot fails to open."""
        location = Location(spark, folder)
        return cls(
            spark,
            location.qualified(),
            **json.loads((location / "snapshot.json").read_text()),
        )

    def texts(self) -> DataFrame:
        """Return ``text_sha256, keep_id, copies, text``, bucketed to avoid shuffling these rows in a digest join."""
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({_TEXTS}) USING parquet "
                f"CLUSTERED BY (text_sha256) INTO {self.buckets} BUCKETS LOCATION {{folder}}",
                folder=f"{self.folder}/texts",
            )
            return self.spark.table(table_name)

    def screen(self, batch: DedupSnapshot) -> DataFrame:
        """Return the ``text_sha256`` of each text in ``batch`` that may be in this snapshot.

        The result may contain a few false positives, but there are no false negatives.
        """
        parts_per_shard = num_partitions_for(
            batch.distinct_texts, self.shards * KEYS_PER_TASK
        )
        incoming = batch.texts().select("text_sha256", _filter_key().alias("key"))
        sharded = incoming.withColumns(
            {
                "shard": F.pmod("key", F.lit(self.shards)),
                "part": F.pmod(F.hash("key"), F.lit(parts_per_shard)),
            }
        )
        filters = self.spark.read.schema(_FILTERS).parquet(f"{self.folder}/filters")
        replicated_filters = filters.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(parts_per_shard - 1)))
        )
        ship_package(self.spark)
        cogrouped = sharded.groupBy("shard", "part").cogroup(
            replicated_filters.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filters, "text_sha256 string")

    def copies_of(self, batch: DedupSnapshot) -> DataFrame:
        """Return this snapshot's ``text_sha256, keep_id, copies`` for texts with a byte-exact match in ``batch``."""
        candidates = batch.texts().join(
            self.screen(batch).hint("shuffle_hash"), "text_sha256", "semi"
        )
        candidate_texts = candidates.select(
            "text_sha256", F.col("text").alias("claimed")
        )
        # Avoid an equality predicate: Spark would use it as a join key and shuffle both sides by text.
        is_exact_match = F.startswith("text", "claimed") & F.startswith(
            "claimed", "text"
        )
        return (
            self.texts()
            .join(candidate_texts, "text_sha256")
            .where(is_exact_match)
            .drop("text", "claimed")
        )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The files and any existing DataFrames remain valid after the drop.
    """
    table_name = f"orderwake_snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _filter_key() -> Column:
    return F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(shard["key"].to_numpy().astype(np.uint64))
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **fuse_filter._asdict()}]
    )


def _probe_filters(incoming: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(incoming), bool)
    for fields in filters.select(FuseFilter._fields).to_pylist():
        is_candidate |= FuseFilter(**fields).might_contain(
            incoming["key"].to_numpy().astype(np.uint64)
        )
    return incoming.select(["text_sha256"]).filter(is_candidate)

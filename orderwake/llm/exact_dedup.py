"""Incremental exact deduplication of a corpus that arrives in batches.

Each batch is deduplicated and written as an immutable snapshot. Its distinct texts are then matched against
earlier snapshots, which finds cross-batch duplicates without re-aggregating earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.selection import text_sha256
from orderwake.llm.snapshots import DedupSnapshot
from orderwake.llm.staging import salted_lookup, scratch_tables, stored
from orderwake.llm.tasks import select_id_and_text
from orderwake.sources.locations import scratch_folder


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``(doc_id, text)`` row.

    Texts are compared byte for byte, with null treated as empty. The largest id in each group is kept. Duplicate
    rows each count towards ``group_size`` and get identical results. A null id is kept only if its group has no
    non-null id.

    The corpus is split into two batches at the approximate median id, which halves the text in each shuffle.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    median_id = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    is_newer = F.coalesce(F.col("doc_id") > F.lit(median_id), F.lit(False))
    with scratch_folder(spark) as folder:
        older_snapshot = DedupSnapshot.write(
            docs.where(~is_newer), (folder / "older").uri
        )
        newer_snapshot = DedupSnapshot.write(
            docs.where(is_newer), (folder / "newer").uri
        )
        updated_groups = stored(
            _build_batch_groups(newer_snapshot, [older_snapshot]),
            (folder / "groups").uri,
        )
        unchanged_groups = (
            older_snapshot.texts()
            .drop("text")
            .join(updated_groups, "text_sha256", "anti")
        )
        return _assign_groups(docs, updated_groups.unionByName(unchanged_groups))


def add_batch(
    batch: DataFrame, previous: Sequence[DedupSnapshot], folder: str
) -> tuple[DataFrame, DedupSnapshot]:
    """Snapshot a batch to a new folder and label its rows as ``find_duplicate_groups`` would on the full corpus.

    Returns the labelled rows and the new snapshot. Include that snapshot in ``previous`` for the next batch.
    """
    snapshot = DedupSnapshot.write(batch, folder)
    return (
        _assign_groups(
            select_id_and_text(batch), _build_batch_groups(snapshot, previous)
        ),
        snapshot,
    )


def _build_batch_groups(
    batch: DedupSnapshot, previous: Sequence[DedupSnapshot]
) -> DataFrame:
    """Merge the batch's duplicate groups with their matches in previous snapshots."""
    matches = [snapshot.copies_of(batch) for snapshot in previous]
    combined = reduce(DataFrame.unionByName, matches, batch.texts().drop("text"))
    return combined.groupBy("text_sha256").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")
    )


def _assign_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        digests = store(docs.select("doc_id", text_sha256().alias("text_sha256")))
        members = salted_lookup(digests, groups, ["text_sha256"], ["doc_id"])
        return stored(
            members.selectExpr(
                "doc_id",
                "keep_id",
                "copies AS group_size",
                "doc_id <=> keep_id AS kept",
                "text_sha256",
            )
        )

"""Compute shingle set statistics for each document, including how many of its shingles occur elsewhere.

That count is an upper bound on the overlap with any other set, so most of a corpus can be pruned before
indexing. Each shingle is shuffled as a six-byte record, packed with others bound for the same bucket.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.selection import text_sha256
from orderwake.llm.staging import (
    Store,
    num_partitions_for,
    scratch_tables,
    shuffle_partitions,
)
from orderwake.llm.tasks import Batches, map_batches, slice_by_text_bytes
from orderwake.llm.words import RaggedArray

# Target text volume per bucket: roughly two million shingles of prose.
TEXT_BYTES_PER_BUCKET = 12 << 20

# Replaces the row index when a shingle occurs in several rows of a slice. It is emitted once for all of them.
_MULTIPLE_ROWS_SENTINEL = 0xFFFF
_OCCURRENCE_DTYPE = np.dtype([("mark", "<u4"), ("row", "<u2")])
_NODES_PER_TASK = 1 << 36

# A single pass over the texts emits two row types: document stats, and shingle occurrences per slice and bucket.
_DOCUMENT_OR_OCCURRENCES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "text_sha256": pa.string(),
        "set_digest": pa.binary(),
        "size": pa.int64(),
        "shared_nearby": pa.int64(),
        "bucket": pa.int64(),
        "sightings": pa.binary(),
    }
)


def compute_shingle_stats(
    docs: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return ``node`` (a unique id), ``doc_id``, ``text_sha256``, ``set_digest``, ``size`` and ``shared`` per row.

    ``shared`` is an upper bound: collisions between truncated hashes can only increase it.
    """
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = max(
        num_partitions_for(text_bytes, TEXT_BYTES_PER_BUCKET),
        4 * shuffle_partitions(spark),
    )
    profile_batches = partial(
        _profile_documents, similarity=similarity, buckets=buckets
    )
    with scratch_tables(spark) as scratch:
        hashed_docs = docs.withColumn("text_sha256", text_sha256())
        profile_rows = scratch(
            map_batches(
                hashed_docs,
                profile_batches,
                from_arrow_schema(_DOCUMENT_OR_OCCURRENCES_SCHEMA),
            )
        )
        cross_slice_counts = (
            profile_rows.where("bucket IS NOT NULL")
            .select("bucket", "node", "sightings")
            .groupBy("bucket")
            .applyInArrow(_find_nodes_with_shared_shingles, "node long")
            .groupBy("node")
            .count()
        )
        shared_count = F.col("shared_nearby") + F.coalesce("count", F.lit(0))
        doc_stats = profile_rows.where("bucket IS NULL").join(
            cross_slice_counts, "node", "left"
        )
        return store(
            doc_stats.select(
                "node",
                "doc_id",
                "text_sha256",
                "set_digest",
                "size",
                shared_count.alias("shared"),
            )
        )


def _profile_documents(
    batches: Batches, similarity: Similarity, buckets: int
) -> Batches:
    node_offset = TaskContext.get().partitionId() * _NODES_PER_TASK
    capped_batches = (
        batch.slice(start, _MULTIPLE_ROWS_SENTINEL)
        for batch in batches
        for start in range(0, len(batch), _MULTIPLE_ROWS_SENTINEL)
    )
    for batch_slice in slice_by_text_bytes(capped_batches):
        sets = similarity.hashed_sets(batch_slice["text"])
        hashes, row_indices = _distinct_shingles_with_rows(sets)
        yield _pad_with_nulls(
            node=node_offset + np.arange(len(batch_slice)),
            doc_id=batch_slice["doc_id"],
            text_sha256=batch_slice["text_sha256"],
            set_digest=[hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            size=sets.counts,
            shared_nearby=sets.counts
            - np.bincount(row_indices, minlength=len(batch_slice))[: len(batch_slice)],
        )
        bucket_ids, occurrences = _pack_into_buckets(hashes, row_indices, buckets)
        yield _pad_with_nulls(
            node=np.full(len(bucket_ids), node_offset),
            bucket=bucket_ids,
            sightings=occurrences,
        )
        node_offset += len(batch_slice)


def _pad_with_nulls(**columns) -> pa.RecordBatch:
    """Build a batch of one row type, filling the other type's columns with nulls."""
    null_column = pa.nulls(len(columns["node"]))
    return pa.record_batch(
        [
            columns.get(name, null_column)
            for name in _DOCUMENT_OR_OCCURRENCES_SCHEMA.names
        ],
        _DOCUMENT_OR_OCCURRENCES_SCHEMA,
    )


def _distinct_shingles_with_rows(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a slice's distinct shingles in ascending order, each with its row index or ``_MULTIPLE_ROWS_SENTINEL``."""
    order = np.argsort(sets.values)
    hashes, first_indices, counts = np.unique(
        sets.values[order], return_index=True, return_counts=True
    )
    return hashes, np.where(
        counts == 1, sets.owners[order[first_indices]], _MULTIPLE_ROWS_SENTINEL
    )


def _pack_into_buckets(
    hashes: np.ndarray, row_indices: np.ndarray, buckets: int
) -> tuple[np.ndarray, list[bytes]]:
    """Bucket sorted hashes by their upper 32 bits and pack the lower 32 bits as a fingerprint."""
    occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
    occurrences["mark"], occurrences["row"] = hashes.astype(np.uint32), row_indices
    bucket_ids, starts = np.unique(
        ((hashes >> 32) * buckets >> 32).astype(np.int64), return_index=True
    )
    return bucket_ids, [
        chunk.tobytes()
        for chunk in RaggedArray(occurrences, np.append(starts, len(hashes)))
    ]


def _find_nodes_with_shared_shingles(bucket: pa.Table) -> pa.Table:
    """Return a node row for each shingle that is unique within its slice but also occurs in another slice."""
    buffers = bucket["sightings"].to_pylist()
    occurrences = np.frombuffer(b"".join(buffers), _OCCURRENCE_DTYPE)
    node_offsets = np.repeat(
        bucket["node"].to_numpy(),
        [len(buffer) // _OCCURRENCE_DTYPE.itemsize for buffer in buffers],
    )
    fingerprint_ids = (
        pa.array(occurrences["mark"].copy()).dictionary_encode().indices.to_numpy()
    )
    is_shared = (np.bincount(fingerprint_ids)[fingerprint_ids] > 1) & (
        occurrences["row"] != _MULTIPLE_ROWS_SENTINEL
    )
    return pa.table({"node": node_offsets[is_shared] + occurrences["row"][is_shared]})

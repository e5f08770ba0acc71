"""Partition-based inverted index in which any two similar sets are guaranteed to share a posting list.

Sets are grouped into size bands, and each band hashes the shingle universe into its own number of segments.
A set allocates 0, 1 or 2 probes to each segment. The first finds sets with an identical subset in that
segment; the second uses one-deletion neighbourhoods to find those that differ by one shingle. If the probe
count exceeds the maximum symmetric difference of a match, some segment has fewer differences than probes,
so the match is found. Any such allocation works, so each set picks the probes with the shortest posting lists.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set
Similarity Joins" (PVLDB 9, 2015).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.staging import Store, scratch_tables
from orderwake.llm.tasks import SLICE_BYTES, Batches, map_batches, slice_by_text_bytes
from orderwake.llm.words import RaggedArray, mix64

_SIGNATURE_SCHEMA = "node long, bands_down byte, spare int, segment int, deletion boolean, signature long"


def postings(sets: DataFrame, similarity: Similarity, store: Store) -> DataFrame:
    """Build ``(list, node, probing)`` postings from the ``(node, text)`` rows in ``sets``.

    For any similar pair, the larger set (or both, if equal in size) probes a posting list that indexes the other.
    """
    with scratch_tables(sets.sparkSession) as scratch:
        generate_signatures = partial(_generate_signatures, similarity=similarity)
        signatures = scratch(
            map_batches(
                sets.select("node", "text"), generate_signatures, _SIGNATURE_SCHEMA
            )
        )
        matched_signatures = scratch(
            signatures.join(scratch(_posting_list_lengths(signatures)), "signature")
        )
        entries = matched_signatures.where("bands_down = 0").select(
            F.xxhash64("signature", "deletion").alias("list"), "node"
        )
        probes = scratch(_select_cheapest_probes(matched_signatures))
        probed_entries = entries.join(probes.select("list").distinct(), "list", "semi")
        return store(
            probes.withColumn("probing", F.lit(True)).unionByName(
                probed_entries.withColumn("probing", F.lit(False))
            )
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(sizes)[1].astype(np.int64)


def _generate_signatures(batches: Batches, similarity: Similarity) -> Batches:
    """Yield signatures to index each set in its own band and to probe that band and any lower one that may hold a match."""
    for batch_slice in slice_by_text_bytes(batches, SLICE_BYTES // 2):
        sets = similarity.hashed_sets(batch_slice["text"])
        max_band_offsets = _size_band(sets.counts) - _size_band(
            similarity.smallest_partner(sets.counts)
        )
        for band_offset in range(max_band_offsets.max() + 1):
            row_indices = np.flatnonzero(max_band_offsets >= band_offset)
            probing_sets = RaggedArray(
                row_indices, np.arange(len(row_indices) + 1)
            ).expanded(sets)
            yield _signatures_in_band(
                batch_slice["node"].to_numpy()[row_indices],
                probing_sets,
                band_offset,
                similarity,
            )


def _signatures_in_band(
    nodes: np.ndarray, sets: RaggedArray, band_offset: int, similarity: Similarity
) -> pa.RecordBatch:
    """Compute subset and one-deletion signatures as sums of hashes, so deleting a shingle is a single subtraction."""
    sizes, owners = sets.counts, sets.owners
    bands = _size_band(sizes) - band_offset
    max_sizes = (1 << bands) - 1
    segment_counts = (
        similarity.most_differences(max_sizes, similarity.largest_partner(max_sizes))
        + 1
    )
    probes_needed = similarity.most_differences(sizes, np.minimum(sizes, max_sizes)) + 1

    segments = RaggedArray.ranges(np.zeros_like(sizes), segment_counts)
    shingle_slots = (
        segments.offsets[owners]
        + (sets.values >> 1).astype(np.int64) % segment_counts[owners]
    )
    shingle_hashes = mix64(sets.values)
    subset_hashes = mix64(
        (segments.values << 8 | bands[segments.owners]).astype(np.uint64)
    )
    np.add.at(subset_hashes, shingle_slots, shingle_hashes)

    slots = np.concatenate([np.arange(len(subset_hashes)), shingle_slots])
    row_indices = segments.owners[slots]
    return pa.record_batch(
        {
            "node": nodes[row_indices],
            "bands_down": np.full(len(row_indices), band_offset, np.int8),
            "spare": (2 * segment_counts - probes_needed).astype(np.int32)[row_indices],
            "segment": segments.values.astype(np.int32)[slots],
            "deletion": np.arange(len(slots)) >= len(subset_hashes),
            "signature": np.concatenate(
                [subset_hashes, subset_hashes[shingle_slots] - shingle_hashes]
            ).view(np.int64),
        }
    )


def _posting_list_lengths(signatures: DataFrame) -> DataFrame:
    """Count entries per signature that can yield a pair. Deletion-only matches imply two differences and are excluded."""
    entry_counts = signatures.groupBy("signature").agg(
        F.expr("count_if(bands_down = 0 AND NOT deletion) AS subsets"),
        F.expr("count_if(bands_down = 0 AND deletion) AS deletions"),
        F.expr("count(*) > 1 AND NOT bool_and(deletion) AS meets"),
    )
    return entry_counts.where("meets AND subsets + deletions > 0").drop("meets")


def _select_cheapest_probes(matched_signatures: DataFrame) -> DataFrame:
    """Drop each set's ``spare`` most expensive probes, where cost is the number of other entries in a probe's lists.

    A segment's second probe is only valid together with its first. If the second is cheaper, both are assigned
    their mean cost, which keeps them adjacent in the ranking and drops the second before the first.
    """
    segment_window = "OVER (PARTITION BY node, bands_down, segment)"
    costs = matched_signatures.repartition("node").selectExpr(
        "*",
        f"sum(if(deletion, 0, subsets - int(bands_down = 0))) {segment_window} AS first_cost",
        f"sum(if(deletion, subsets, deletions)) {segment_window} AS second_cost",
    )
    probes = costs.selectExpr(
        "*", "explode(if(deletion, array(2), array(1, 2))) AS probe"
    )
    mean_cost = (F.col("first_cost") + F.col("second_cost")) / 2
    probe_cost = F.when(
        F.col("probe") == 1, F.least("first_cost", mean_cost)
    ).otherwise(F.greatest("second_cost", mean_cost))
    cost_window = Window.partitionBy("node", "bands_down").orderBy(
        probe_cost.desc(), "segment", F.desc("probe")
    )
    selected_probes = probes.withColumn(
        "place", F.dense_rank().over(cost_window)
    ).where("place > spare")
    nonempty_probes = selected_probes.where(
        "if(probe = 1, first_cost, if(deletion, subsets, deletions)) > 0"
    )
    return nonempty_probes.selectExpr(
        "xxhash64(signature, probe = 2 AND NOT deletion) AS list", "node"
    )

"""Verify candidate pairs by exact Jaccard similarity, in balanced tiles of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.staging import Store, num_partitions_for, shuffle_partitions

# Target text volume per tile, assuming no two of its pairs share a text.
TEXT_BYTES_PER_TILE = 3 << 20


def verified_links(
    pairs: DataFrame, sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return the ``(node, other, text_bytes)`` pairs that meet the threshold, as ``(node, other, overlap, union_size)``.

    Pairs are hash-partitioned into tiles, so a set with many candidates does not cause skew. Each tile
    receives one copy of every text it needs.
    """
    pairs = store(pairs)
    text_bytes = pairs.agg(F.sum("text_bytes")).first()[0]
    num_tiles = max(
        num_partitions_for(text_bytes, TEXT_BYTES_PER_TILE),
        2 * shuffle_partitions(pairs.sparkSession),
    )
    tiled_pairs = pairs.select(
        F.pmod(F.xxhash64("node", "other"), F.lit(num_tiles)).alias("tile"),
        "node",
        "other",
    )
    tile_nodes = (
        tiled_pairs.select("tile", "node")
        .union(tiled_pairs.select("tile", "other"))
        .distinct()
    )
    texts = tile_nodes.join(sets, "node").selectExpr(
        "tile AS needed_in", "node AS owner", "text"
    )

    def verify(tile_pairs: pa.Table, tile_texts: pa.Table) -> pa.Table:
        return _verify_tile_pairs(tile_pairs, tile_texts, similarity)

    cogrouped = tiled_pairs.groupBy("tile").cogroup(texts.groupBy("needed_in"))
    return store(
        cogrouped.applyInArrow(
            verify, "node long, other long, overlap long, union_size long"
        )
    )


def _verify_tile_pairs(
    pairs: pa.Table, texts: pa.Table, similarity: Similarity
) -> pa.Table:
    sets = similarity.exact_sets(texts["text"].combine_chunks())
    shingle_ids = list(sets)
    left_rows, right_rows = (
        pc.index_in(pairs[column], texts["owner"]).to_numpy()
        for column in ("node", "other")
    )
    last_seen_pair = np.full(sets.values.max() + 1, -1)
    overlaps = np.empty(len(pairs), np.int64)
    for pair_index, (left_row, right_row) in enumerate(
        zip(left_rows.tolist(), right_rows.tolist(), strict=True)
    ):
        last_seen_pair[shingle_ids[left_row]] = pair_index
        overlaps[pair_index] = np.count_nonzero(
            last_seen_pair[shingle_ids[right_row]] == pair_index
        )
    sizes = sets.counts[left_rows]
    other_sizes = sets.counts[right_rows]
    scored_pairs = pa.table(
        {
            "node": pairs["node"],
            "other": pairs["other"],
            "overlap": overlaps,
            "union_size": sizes + other_sizes - overlaps,
        }
    )
    return scored_pairs.filter(similarity.reached(overlaps, sizes, other_sizes))

"""Generate candidate pairs that share a posting list, are not yet connected, and pass the size and overlap filters.

``postings`` holds ``(list, node, probing)`` with each set's ``size, widest, text_bytes`` and the ``root`` of its
current component. Collisions are found at the component level, so members of one component are never paired.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.staging import Store
from orderwake.llm.tasks import Batches, map_batches, slice_by_text_bytes

SIZE_FILTER_SQL = "other_size <= widest AND size <= other_widest"

# For components with at least this many members, candidates are first checked against the union of the members' shingles.
LARGE_COMPONENT_SIZE = 8


def alias_as_other(sets: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Alias a set's columns for use as the right side of a pair."""
    aliased_cols = (
        f"{name} AS other_{name}" for name in ("root", "size", "widest", "text_bytes")
    )
    return sets.selectExpr(*passthrough_cols, "node AS other", *aliased_cols)


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Normalize node order and deduplicate pairs, returning the schema that ``verified_links`` expects."""
    return pairs.selectExpr(
        "greatest(node, other) AS node",
        "least(node, other) AS other",
        "text_bytes + other_text_bytes AS text_bytes",
    ).distinct()


def find_cross_component_pairs(
    postings: DataFrame, sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Pair members of colliding components, pruning members of the smaller one by their overlap with the larger.

    Pairs are generated per posting list, or by cross joining the members if that yields fewer pairs. The latter
    applies to a near miss of a large component, which collides with most of its members on many posting lists.
    """
    root_pair = F.sort_array(F.array("root", "other_root"))
    collisions = store(_count_component_collisions(postings, store)).withColumn(
        "couple", root_pair
    )
    members = store(postings.drop("list", "probing").distinct())
    component_sizes = (
        members.groupBy("root").count().select(F.struct("count", "root").alias("one"))
    )
    component_pairs = (
        collisions.groupBy("couple")
        .agg(F.sum("meetings").alias("meetings"))
        .join(component_sizes, F.expr("one.root = couple[0]"))
        .join(component_sizes.toDF("another"), F.expr("another.root = couple[1]"))
        .selectExpr(
            "least(one, another).root AS root",
            "greatest(one, another).root AS other_root",
            f"greatest(one, another).count >= {LARGE_COMPONENT_SIZE} AS is_large",
            "meetings / one.count >= another.count AS is_frequent",
        )
    )
    candidates = store(component_pairs.join(members, "root"))
    tightened = _tighten_size_bounds(
        candidates.where("is_large"), members, sets, similarity, store
    )
    eligible = store(candidates.where("NOT is_large").unionByName(tightened))
    pairs_by_member = eligible.where("is_frequent").join(
        alias_as_other(members), "other_root"
    )
    pairs_by_list = (
        collisions.join(
            eligible.where("NOT is_frequent").select(root_pair.alias("couple")),
            "couple",
            "semi",
        )
        .join(postings.where("probing"), ["list", "root"])
        .join(
            alias_as_other(postings.where("NOT probing"), "list"),
            ["list", "other_root"],
        )
    )
    return deduplicate_pairs(
        pairs_by_list.unionByName(pairs_by_member, allowMissingColumns=True).where(
            SIZE_FILTER_SQL
        )
    )


def _count_component_collisions(postings: DataFrame, store: Store) -> DataFrame:
    """Count collisions per posting list between one component's probes and another's size-compatible entries.

    The size filter runs on each list's few distinct sizes first, which prunes incompatible sets in bulk.
    """
    component_stats = store(
        postings.groupBy("list", "probing", "root").agg(
            F.min("size").alias("size"),
            F.max("widest").alias("widest"),
            F.count("*").alias("postings"),
        )
    )
    join_keys = ["list", "other_size", "other_widest"]
    entries = component_stats.where("NOT probing").select(
        "list", "size", "widest", "root", "postings"
    )
    other_entries = entries.toDF(*join_keys, "other_root", "other_postings")
    return (
        component_stats.where("probing")
        .join(other_entries.select(*join_keys).distinct(), "list")
        .where(SIZE_FILTER_SQL)
        .join(other_entries, join_keys)
        .where("root != other_root")
        .selectExpr(
            "list",
            "root",
            "other_root",
            "double(postings) * other_postings AS meetings",
        )
    )


def _tighten_size_bounds(
    candidates: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    store: Store,
) -> DataFrame:
    """Tighten ``widest`` and prune candidates, using overlap with the whole component to bound overlap with any member."""

    def extract_shingles(nodes: DataFrame, owner_col: str) -> DataFrame:
        texts = nodes.join(sets.select("node", "text"), "node").select(
            F.col(owner_col).alias("owner"), "text"
        )
        shingles = map_batches(
            texts,
            partial(_distinct_shingles, similarity=similarity),
            "owner long, shingle long",
        )
        return shingles.withColumnRenamed("owner", owner_col)

    min_sizes = members.groupBy(F.col("root").alias("other_root")).agg(
        F.min("size").alias("smallest")
    )
    eligible = store(
        candidates.join(min_sizes, "other_root").where("widest >= smallest")
    )
    target_members = members.selectExpr("node", "root AS other_root").join(
        eligible.select("other_root").distinct(), "other_root"
    )
    overlap_counts = (
        eligible.join(
            extract_shingles(eligible.select("node").distinct(), "node"), "node"
        )
        .join(
            extract_shingles(target_members, "other_root").distinct(),
            ["other_root", "shingle"],
        )
        .groupBy(*eligible.columns)
        .count()
    )
    tightened = overlap_counts.withColumn(
        "widest", similarity.widest_partner(F.col("size"), F.col("count"))
    )
    return tightened.where("widest >= smallest").select(*candidates.columns)


def _distinct_shingles(batches: Batches, similarity: Similarity) -> Batches:
    for batch_slice in slice_by_text_bytes(batches):
        sets = similarity.hashed_sets(batch_slice["text"])
        shingles = pa.table(
            {
                "owner": batch_slice["owner"].take(sets.owners),
                "shingle": sets.values.view(np.int64),
            }
        )
        yield from shingles.group_by(
            shingles.column_names, use_threads=False
        ).aggregate([]).to_batches()

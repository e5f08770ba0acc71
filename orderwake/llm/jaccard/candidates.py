"""Generate candidate pairs from the index's posting lists without enumerating all pairs in a large cluster.

``sets`` has one ``(node, size, widest, text_bytes, text)`` row per set, where ``widest`` is the maximum size of
a matching set. ``postings`` has the columns ``(list, node, probing)``.

Long posting lists are only aggregated or joined with a materialised table. Spark splits such skewed joins
across tasks.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwake.llm.jaccard.components import find_component_roots
from orderwake.llm.jaccard.open_pairs import (
    SIZE_FILTER_SQL,
    alias_as_other,
    deduplicate_pairs,
    find_cross_component_pairs,
)
from orderwake.llm.jaccard.similarity import Similarity
from orderwake.llm.jaccard.verification import verified_links
from orderwake.llm.staging import Store

# Maximum number of posting list leaders that a set is compared with in each leader pass.
LEADS_PER_SET = 3

# With this many cross-component collisions per set or fewer, another leader pass is not worth its fixed cost.
OPEN_MEETINGS_PER_SET = 64


def find_connected_components(
    postings: DataFrame, sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return a ``(node, root)`` row for every set that is connected to a smaller node.

    Leader passes connect large clusters with a few comparisons per member. Once they stop paying off, every
    pair that shares a posting list but is still in different components is verified.
    """
    active = _filter_postings_by_size(postings, sets, store)
    roots = active.select("node", "root").limit(0)

    def verify_and_merge(pairs: DataFrame) -> DataFrame:
        edges = verified_links(pairs, sets, similarity, store).select("node", "other")
        return find_component_roots(edges.union(roots), store)

    stop_threshold = OPEN_MEETINGS_PER_SET * sets.count()
    previous_collisions = float("inf")
    for seed in itertools.count():
        roots = verify_and_merge(_find_leader_candidates(active, seed, store))
        labelled = store(
            active.drop("root")
            .join(roots, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
        )
        collisions_by_list = store(_count_cross_component_collisions(labelled))
        active = store(labelled.join(collisions_by_list, "list", "semi"))
        collisions = collisions_by_list.agg(F.sum("meetings")).first()[0] or 0
        if collisions <= stop_threshold or collisions > previous_collisions / 2:
            break
        previous_collisions = collisions
    return (
        verify_and_merge(find_cross_component_pairs(active, sets, similarity, store))
        if collisions
        else roots
    )


def find_all_edges(
    postings: DataFrame, sets: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return each pair of similar sets once, as ``(node, other, overlap, union_size)``."""
    pairs = find_cross_component_pairs(
        _filter_postings_by_size(postings, sets, store), sets, similarity, store
    )
    return verified_links(pairs, sets, similarity, store)


def _filter_postings_by_size(
    postings: DataFrame, sets: DataFrame, store: Store
) -> DataFrame:
    """Keep postings within the size bounds of their list's opposite side. Each set starts as its own root."""
    with_sizes = store(postings.join(sets.drop("text"), "node"))
    opposite_bounds = with_sizes.groupBy(
        "list", (~F.col("probing")).alias("probing")
    ).agg(F.min("size").alias("other_size"), F.max("widest").alias("other_widest"))
    eligible = with_sizes.join(store(opposite_bounds), ["list", "probing"]).where(
        SIZE_FILTER_SQL
    )
    return store(eligible.select(*with_sizes.columns, F.col("node").alias("root")))


def _find_leader_candidates(postings: DataFrame, seed: int, store: Store) -> DataFrame:
    """Pair each set with the leaders from other components that occur most often across its posting lists.

    Each list has two leaders: the entry with the least unique content, which is likely the original of its
    cluster, and one chosen at random.
    """
    entries = alias_as_other(postings.where("NOT probing"), "list")
    entry = F.struct(*entries.drop("list").columns)
    random_key = F.xxhash64("other", F.lit(seed))
    likely_original = F.max_by(
        entry, F.struct(F.expr("other_widest / other_size"), random_key)
    )
    leaders = entries.groupBy("list").agg(
        F.array(likely_original, F.min_by(entry, random_key)).alias("leaders")
    )
    candidates = (
        postings.where("probing")
        .join(store(leaders), "list")
        .select("*", F.inline("leaders"))
    )
    cross_component = candidates.where(f"root != other_root AND {SIZE_FILTER_SQL}")
    pair_counts = cross_component.groupBy(
        "node", "text_bytes", "other", "other_text_bytes"
    ).count()
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "other")
    )
    return deduplicate_pairs(
        pair_counts.withColumn("place", rank).where(F.col("place") <= LEADS_PER_SET)
    )


def _count_cross_component_collisions(postings: DataFrame) -> DataFrame:
    """Count the probe-entry pairs from different components in each posting list, omitting lists with none."""
    component_counts = postings.groupBy("list", "root").agg(
        F.expr("cast(count_if(probing) AS decimal(18)) AS probes"),
        F.expr("count_if(NOT probing) AS entries"),
    )
    collisions = F.expr(
        "sum(probes) * sum(entries) - sum(probes * entries) AS meetings"
    )
    return component_counts.groupBy("list").agg(collisions).where("meetings > 0")

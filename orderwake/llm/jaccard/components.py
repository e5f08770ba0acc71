"""Compute connected components by alternating per-block star contraction with pointer jumping."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwake.llm.staging import Store, num_partitions_for
from orderwake.sources.shipping import ship_package

EDGES_PER_BLOCK = 250_000


def find_component_roots(
    edges: DataFrame, store: Store, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given ``(node, other)`` edges, return ``(node, root)`` for every node except the smallest in each component.

    Each iteration contracts every block of edges into stars, then points every node at its root's root. Edges are
    first partitioned pseudo-randomly to limit skew: a hub has at most one edge per block before grouping by node.
    """
    ship_package(edges.sparkSession)
    pointers = edges.selectExpr("node", "other AS root")
    partition_keys = ["node", "root"]
    while True:
        block = F.pmod(
            F.xxhash64(*partition_keys),
            F.lit(num_partitions_for(pointers.count(), links_per_block)),
        )
        stars = store(
            pointers.withColumn("block", block)
            .groupBy("block")
            .applyInArrow(_contract_to_stars, "node long, root long")
        )
        if _are_disjoint(stars):
            return stars.distinct()
        root_parents = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        compressed = stars.join(root_parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        pointers = store(compressed.distinct())
        partition_keys = ["node"]


def _are_disjoint(stars: DataFrame) -> bool:
    members = stars.select(F.explode(F.array("node", "root")).alias("member"), "root")
    return (
        members.groupBy("member")
        .agg(F.expr("min(root) < max(root) AS torn"))
        .where("torn")
        .count()
        == 0
    )


def _contract_to_stars(block: pa.Table) -> pa.Table:
    """Map each non-root node to the smallest node it is connected to within the block."""
    nodes, endpoints = np.unique(
        np.stack([block["node"].to_numpy(), block["root"].to_numpy()]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_child], "root": nodes[roots[is_child]]})

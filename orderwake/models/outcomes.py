"""Compute the probability that an order in a given status is eventually delivered, cancelled or deleted.

Observed transitions define an absorbing Markov chain over the statuses. Status is free text, so the state space
is unbounded. The chain is solved exactly by state elimination, which costs no more for a cycle than for a path.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwake.functions.events import DELETE
from orderwake.operators.events import filter_timestamped_events
from orderwake.operators.lifecycle import get_event_transitions
from orderwake.operators.slices import sum_preceding
from orderwake.session import checkpoint_dataframe
from orderwake.sources.shipping import ship_package

TERMINAL_STATES = ("delivered", "cancelled", "deleted")

# Approximate number of statuses eliminated together in one task.
STATUSES_PER_BLOCK = 256

# Sink state for closed sets of statuses that can never reach a terminal state.
_NO_TERMINAL_STATE = "never"


def compute_outcome_probabilities(
    history: DataFrame, statuses_per_block: int = STATUSES_PER_BLOCK
) -> DataFrame:
    """Return the transition count and terminal state probabilities for each status with outgoing transitions."""
    ship_package(history.sparkSession)
    transition_counts = checkpoint_dataframe(_count_transitions(history))
    edges = transition_counts.selectExpr(
        "source", "target", "double(count) AS weight", "true AS is_open"
    )
    while num_open_states := edges.where("is_open").select("source").distinct().count():
        edges = checkpoint_dataframe(
            _eliminate_state_blocks(
                edges, blocks=math.ceil(num_open_states / statuses_per_block)
            )
        )
    probabilities = [
        F.expr(f"least(sum(if(target = '{state}', weight, 0)), 1) AS p_{state}")
        for state in TERMINAL_STATES
    ]
    statuses = transition_counts.groupBy("source", "status").agg(
        F.expr("sum(count) AS transitions")
    )
    return statuses.join(edges.groupBy("source").agg(*probabilities), "source").drop(
        "source"
    )


def _count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions up to each order's first terminal state. A node id is a terminal state or a status hash."""
    terminal_state_sql = f"""CASE WHEN op = '{DELETE}' THEN 'deleted'
        WHEN status IN ('DELIVERED', 'CANCELLED') THEN if(status = 'DELIVERED', 'delivered', 'cancelled') END"""
    events = filter_timestamped_events(history).selectExpr(
        "*", f"{terminal_state_sql} AS ending"
    )
    transitions = get_event_transitions(
        events, earlier_endings=sum_preceding(F.expr("bigint(ending IS NOT NULL)"))
    )
    node_id_template = "coalesce(sha2({}, 256), 'no status')"
    return (
        transitions.where("earlier_endings = 0")
        .selectExpr(
            "before.status AS from_status",
            "ending",
            "if(ending IS NULL, status, NULL) AS next_status",
        )
        .groupBy("from_status", "ending", "next_status")
        .count()
        .selectExpr(
            "from_status AS status",
            f"{node_id_template.format('from_status')} AS source",
            f"coalesce(ending, {node_id_template.format('next_status')}) AS target",
            "count",
        )
    )


def _eliminate_state_blocks(moves: DataFrame, blocks: int) -> DataFrame:
    """Compute the exit probabilities of each block of states and reroute its incoming edges to those exits.

    Blocks eliminated in the same pass must not be connected, so the higher-degree endpoint of each cross-block
    edge is deferred to a later pass. Hubs are therefore eliminated last, when few edges remain, limiting fill-in.
    """

    def block_id(endpoint: str) -> Column:
        return F.pmod(F.xxhash64(endpoint), F.lit(blocks))

    open_edges = moves.where("is_open")
    open_targets = open_edges.selectExpr("source AS target").distinct()
    cross_block_edges = open_edges.where(block_id("source") != block_id("target")).join(
        open_targets, "target"
    )
    degrees = (
        cross_block_edges.selectExpr("explode(array(source, target)) AS source")
        .groupBy("source")
        .count()
    )
    deferred_states = (
        cross_block_edges.join(degrees, "source")
        .join(degrees.toDF("target", "target_count"), "target")
        .selectExpr(
            "if((count, source) > (target_count, target), source, target) AS source"
        )
        .distinct()
    )
    block_edges = open_edges.join(deferred_states, "source", "anti").withColumn(
        "block", block_id("source")
    )
    exits = checkpoint_dataframe(
        block_edges.groupBy("block").applyInArrow(
            _compute_exit_probabilities, "source string, target string, weight double"
        )
    )
    rerouted = (
        moves.join(exits.select("source").distinct(), "source", "anti")
        .join(exits.toDF("target", "exit", "share"), "target", "left")
        .groupBy("source", F.coalesce("exit", "target").alias("target"), "is_open")
        .agg(F.expr("sum(weight * coalesce(share, 1)) AS weight"))
    )
    return rerouted.unionByName(exits.withColumn("is_open", F.lit(False)))


def _compute_exit_probabilities(moves: pa.Table) -> pa.Table:
    """Compute, for each state in a block, the probability of first leaving the block via each target."""
    sources = moves["source"].unique()
    nodes = pa.chunked_array(
        [sources, [_NO_TERMINAL_STATE], *moves["target"].chunks], sources.type
    ).unique()
    weights = np.zeros((len(sources), len(nodes)))
    indices = tuple(
        pc.index_in(moves[endpoint], nodes).to_numpy()
        for endpoint in ("source", "target")
    )
    np.add.at(weights, indices, moves["weight"].to_numpy())
    for state, row in enumerate(weights):
        # Self-loops delay the exit but do not change the exit probabilities.
        row[state] = 0
        if not row.any():
            row[len(sources)] = 1
        row /= row.sum()
        predecessors = np.flatnonzero(weights[:, state])
        weights[predecessors] += np.outer(weights[predecessors, state], row)
        weights[predecessors, state] = 0
    source_idx, target_idx = np.nonzero(weights)
    return pa.table(
        {
            "source": nodes.take(source_idx),
            "target": nodes.take(target_idx),
            "weight": weights[source_idx, target_idx],
        }
    )

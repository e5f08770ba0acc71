"""Jobs that restore the state table from the history. Stop the ingest job while they run."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.operators.current import preview
from orderwake.operators.merge import (
    get_latest_upserts,
    plan_repair,
    get_planned_writes,
)
from orderwake.operators.replay import replay_batches
from orderwake.schemas import STATE
from orderwake.sources.tables import open_table, read_table

log = logging.getLogger(__name__)


def rebuild_state(spark: SparkSession, history: str, state: str) -> DataFrame:
    """Upsert each order's latest create or update, ignoring deletes and the existing row's timestamp.

    Logs the first 20 rows and returns the table.
    """
    table = open_table(spark, state, STATE)
    table.upsert(get_latest_upserts(read_table(spark, history)))
    state_df = table.read()
    log.info("first state rows:\n%s", "\n".join(map(str, preview(state_df).collect())))
    return state_df


def repair_state(spark: SparkSession, history: str, state: str) -> DataFrame:
    """Reconcile the state table with the history, never reverting an order to an older event.

    Returns the table, with ``repaired`` set to true for rows that this run inserted or updated.
    """
    table = open_table(spark, state, STATE)
    now = F.lit(datetime.now(UTC))
    repairs_df = get_planned_writes(
        plan_repair(table.read(), read_table(spark, history))
    )
    table.upsert(
        repairs_df.withColumn("updated_at", now), delete=F.expr("action = 'delete'")
    )
    return table.read().withColumn("repaired", F.col("updated_at").eqNullSafe(now))


def recover_state(spark: SparkSession, history: str, state: str) -> DataFrame:
    """Overwrite the state table by replaying every history batch as the ingest job would merge it."""
    table = open_table(spark, state, STATE)
    table.overwrite(replay_batches(read_table(spark, history)))
    return table.read()

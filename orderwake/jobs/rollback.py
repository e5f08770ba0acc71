"""Roll back a period of bad ingestion. Stop the ingest job while this runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwake.operators.merge import plan_reset
from orderwake.schemas import HISTORY, ORDER_COLUMNS, STATE, TableSpec, to_ddl
from orderwake.sources.commits import Batch
from orderwake.sources.tables import open_table

RESETS = TableSpec(
    ORDER_COLUMNS
    | {
        "withdrawn_rows": "bigint",
        "action": "string",
        "old": f"struct<{to_ddl(STATE.columns)}>",
        "period": "string",
    }
)


def roll_back_period(
    spark: SparkSession,
    history: str,
    state: str,
    withdrawn: str,
    resets: str,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Delete the rows ingested in a period, and recompute the affected orders from the remaining history.

    The rows are first backed up to ``withdrawn``, and each order's old and new state rows are saved to
    ``resets``. Every step is recorded under the period, so an interrupted run can be restarted and reruns
    are idempotent. Returns the resets.
    """
    history_table = open_table(spark, history, HISTORY)
    state_table = open_table(spark, state, STATE)
    start, end = (ts.astimezone(UTC).isoformat() for ts in (since, until))
    in_period = (
        f"ingest_time >= TIMESTAMP '{start}' AND ingest_time < TIMESTAMP '{end}'"
    )
    period = f"{start}/{end}"
    batch = Batch(f"rollback {period}", 0)
    history_df = history_table.read()

    open_table(spark, withdrawn, TableSpec(dict(history_df.dtypes))).append(
        history_df.where(in_period), batch
    )
    resets_table = open_table(spark, resets, RESETS)
    remaining_df = history_df.where(f"({in_period}) IS NOT TRUE")
    plan_df = plan_reset(
        state_table.read().select(*STATE.columns),
        history_df.where(in_period),
        remaining_df,
    )
    resets_table.append(plan_df.withColumn("period", F.lit(period)), batch)

    saved_plan_df = resets_table.read().where(F.col("period") == period)
    history_table.delete(in_period)
    changes_df = saved_plan_df.where("action != 'unchanged'").withColumn(
        "updated_at", F.current_timestamp()
    )
    state_table.upsert(changes_df, batch, delete=F.expr("action = 'removed'"))
    return saved_plan_df.selectExpr(
        "order_id", "withdrawn_rows", "action", *list(ORDER_COLUMNS)[1:]
    )

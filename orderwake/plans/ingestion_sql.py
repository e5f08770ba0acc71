"""DuckDB reference queries for the ``ingestion`` plans, excluding wall-clock columns."""

from orderwake.plans.export_sql import (
    EVENT_FIELDS,
    IS_VALID,
    MESSAGES,
    STATE,
    latest,
    merge_steps_sql,
)
from orderwake.plans.streams_sql import STATUS_METRICS_STREAM

_FINAL_STATE = "SELECT order_id, user_id, amount, status, event_time, last_event_id FROM final WHERE present"

CDC_INGEST_STREAM = (
    f"{merge_steps_sql(STATE, MESSAGES, 'batch_day IS NULL')} {_FINAL_STATE}"
)

CDC_INGEST_RESTARTS = f"{merge_steps_sql(STATE, MESSAGES, 'batch_day')} {_FINAL_STATE}"

CDC_INGEST_LIVE_BROKER = CDC_INGEST_RESTARTS

CDC_BATCH_REPORT = f"""{merge_steps_sql(STATE, MESSAGES, "batch_day")},
    actions AS (SELECT batch, action FROM steps JOIN changes USING (order_id, step)),
    days AS (
        SELECT batch_day, count(*) AS messages, count(*) FILTER (NOT {IS_VALID}) AS rejected
        FROM {MESSAGES} GROUP BY batch_day)
    SELECT batch_day, row_number() OVER (ORDER BY batch_day) - 1 AS batch_id, messages, rejected,
        (SELECT count(*) FROM actions WHERE batch = batch_day AND action = 'insert') AS inserted,
        (SELECT count(*) FROM actions WHERE batch = batch_day AND action = 'update') AS updated,
        (SELECT count(*) FROM actions WHERE batch = batch_day AND action = 'delete') AS deleted
    FROM days"""

CDC_CRASH_RECOVERY = f"SELECT {EVENT_FIELDS} FROM {MESSAGES} WHERE {IS_VALID}"

DEAD_LETTER_STREAM = f"""
    SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, event_time) AS event_time)
    FROM (SELECT {EVENT_FIELDS} FROM {MESSAGES} WHERE NOT {IS_VALID})"""

RAW_LANDING_STREAM = f"SELECT {EVENT_FIELDS} FROM {MESSAGES}"

DAILY_RUN_WITH_CHECKS = f"""
    SELECT 'history' AS output_name, count(*) AS row_count FROM ({CDC_CRASH_RECOVERY})
    UNION ALL SELECT 'dead_letters', count(*) FROM ({DEAD_LETTER_STREAM})
    UNION ALL SELECT 'state', count(*) FROM {latest(MESSAGES)} WHERE op <> 'd'
    UNION ALL SELECT 'metrics', count(*) FROM ({STATUS_METRICS_STREAM})"""

TOPIC_READ_FROM_LATEST = f"""
    SELECT partition_id, msg_offset, msg_key, broker_time, octet_length(msg_value) AS value_bytes,
        if(broker_time < TIMESTAMP '2025-03-19', 1, 2) AS run_no
    FROM {MESSAGES} WHERE broker_time >= TIMESTAMP '2025-03-18'"""

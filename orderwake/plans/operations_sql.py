"""DuckDB SQL equivalents of the plans in ``operations``."""

from orderwake.plans.export_sql import (
    HISTORY,
    IS_VALID,
    DEAD_LETTERS,
    MESSAGES,
    STATE,
    latest,
    merge_steps_sql,
)

_IN_ROLLBACK_PERIOD = "ingest_time::DATE = DATE '2025-03-14'"

ROLLBACK_INGEST_PERIOD = f"""
    SELECT order_id, withdrawn_rows,
        CASE WHEN s.order_id IS NULL THEN if(e.order_id IS NULL, 'unchanged', 'inserted')
            WHEN e.order_id IS NULL THEN 'removed'
            WHEN (s.user_id, s.amount, s.status, s.event_time, s.last_event_id)
                IS DISTINCT FROM (e.user_id, e.amount, e.status, e.event_time, e.event_id) THEN 'replaced'
            ELSE 'unchanged' END AS action,
        e.user_id, e.amount, e.status, e.event_time, e.event_id AS last_event_id
    FROM (SELECT order_id, count(*) AS withdrawn_rows FROM {HISTORY} WHERE {IS_VALID} AND {_IN_ROLLBACK_PERIOD} GROUP BY ALL)
    LEFT JOIN (FROM {latest(HISTORY, f"{IS_VALID} AND NOT {_IN_ROLLBACK_PERIOD}")} WHERE op <> 'd') e USING (order_id)
    LEFT JOIN {STATE} s USING (order_id)"""

ERASE_INACTIVE_USERS = f"""
    WITH sightings AS (
        SELECT 'orders_bronze' AS table_name, user_id, ingest_time AS seen_at FROM {HISTORY}
        UNION ALL SELECT 'orders_current', user_id, updated_at FROM {STATE}
        UNION ALL SELECT 'orders_dlq', user_id, broker_time FROM {DEAD_LETTERS})
    SELECT table_name, seen_at::DATE AS row_day, count(*) AS row_count, count(user_id) FILTER (inactive) AS erased_rows,
        count(*) FILTER (inactive OR user_id IS NULL) AS anonymous_rows,
        count(DISTINCT user_id) FILTER (NOT inactive) AS remaining_users
    FROM (SELECT *, max(seen_at) OVER (PARTITION BY user_id) < TIMESTAMP '2025-03-10' AS inactive FROM sightings)
    GROUP BY ALL"""

CONSUMER_LAG_REPORT = f"""
    WITH placed AS (
        SELECT job_name, partition_id, msg_offset, msg_value, broker_time, max(broker_time) OVER () AS newest,
            max(msg_offset) FILTER (broker_time < stop) OVER (PARTITION BY job_name, partition_id) AS committed_offset
        FROM {MESSAGES},
            (VALUES ('main', TIMESTAMP '2025-03-20 12:00:00'), ('metrics', TIMESTAMP '2025-03-19')) j(job_name, stop))
    SELECT job_name, partition_id, committed_offset, max(msg_offset) AS last_offset,
        count(*) FILTER (unread) AS lag_messages,
        coalesce(sum(octet_length(msg_value)) FILTER (unread), 0)::BIGINT AS lag_bytes,
        coalesce(max(epoch_us(newest) - epoch_us(broker_time)) FILTER (unread) // 1000000, 0) AS lag_seconds
    FROM (SELECT *, committed_offset IS NULL OR msg_offset > committed_offset AS unread FROM placed)
    GROUP BY ALL"""

CONCURRENT_STATE_WRITERS = f"""{merge_steps_sql(STATE, MESSAGES, "batch_day")},
    after_day AS (
        SELECT batch_day, s.*
        FROM steps s LEFT JOIN changes c USING (order_id, step), (SELECT DISTINCT batch_day FROM {MESSAGES})
        WHERE step = 0 OR c.batch <= batch_day
        QUALIFY step = max(step) OVER (PARTITION BY batch_day, order_id))
    SELECT batch_day, status, count(*) AS live_orders, sum(amount)::BIGINT AS total_amount
    FROM after_day WHERE present GROUP BY ALL"""

"""DuckDB reference queries for the ``history`` plans, excluding wall-clock columns."""

from orderwake.plans.export_sql import (
    EVENT_FIELDS,
    HISTORY,
    IS_VALID_WITH_TIME,
    IS_VALID,
    LATEST_FIRST,
    MESSAGES,
    latest,
    versions,
)

LATEST_EVENT_PER_ORDER = f"""
    SELECT {EVENT_FIELDS}, event_count FROM {latest(HISTORY)}
    JOIN (SELECT order_id, count(*) AS event_count FROM {HISTORY} WHERE {IS_VALID} GROUP BY ALL) USING (order_id)"""

_AS_OF_FILTER = f"{IS_VALID_WITH_TIME} AND event_time <= TIMESTAMP '2025-03-12' AND ingest_time <= TIMESTAMP '2025-03-12 06:00:00'"

STATE_AS_OF = f"""
    SELECT order_id, user_id, amount, status, event_time, event_id AS last_event_id
    FROM {latest(HISTORY, _AS_OF_FILTER)} WHERE op <> 'd'"""

ORDER_VERSIONS = versions(HISTORY)

DEDUP_HISTORY = f"SELECT {EVENT_FIELDS}, min(ingest_time) AS ingest_time, count(*) AS copies FROM {HISTORY} GROUP BY ALL"

HISTORY_RETENTION = f"""
    SELECT * FROM {HISTORY} WHERE ingest_time >= TIMESTAMP '2025-03-10'
    UNION ALL
    SELECT * FROM {HISTORY} WHERE ingest_time < TIMESTAMP '2025-03-10' AND {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST}, ingest_time) = 1"""

HISTORY_ADD_EVENT_TYPE = f"""
    SELECT {EVENT_FIELDS}, NULL AS event_type FROM {HISTORY}
    UNION ALL SELECT {EVENT_FIELDS}, doc ->> '$.event_type' FROM {MESSAGES} WHERE {IS_VALID}"""

HISTORY_QUALITY_REPORT = f"""
    SELECT ingest_time::DATE AS ingest_day, count(*) AS total_rows,
        count(*) FILTER (NOT {IS_VALID}) AS missing_key,
        count(*) FILTER (event_time IS NULL) AS missing_time,
        count(*) FILTER (event_time > ingest_time) AS future_time,
        count(*) FILTER (op NOT IN ('c', 'u', 'd')) AS unknown_op,
        count(*) FILTER (status NOT IN ('CREATED', 'PAID', 'SHIPPING', 'DELIVERED', 'CANCELLED')) AS unknown_status,
        count(*) FILTER (amount <= 0) AS bad_amount,
        count(*) - count(DISTINCT ({EVENT_FIELDS})) AS extra_copies
    FROM {HISTORY} GROUP BY ALL"""

EVENT_ID_CONFLICTS = f"""
    SELECT event_id, count(*) AS row_count, count(*) FILTER (from_topic) AS topic_rows,
        count(DISTINCT ({EVENT_FIELDS})) AS variants, count(DISTINCT order_id) AS distinct_orders
    FROM (SELECT {EVENT_FIELDS}, false AS from_topic FROM {HISTORY} UNION ALL SELECT {EVENT_FIELDS}, true FROM {MESSAGES})
    WHERE event_id IS NOT NULL GROUP BY event_id HAVING variants > 1"""

OUT_OF_ORDER_EVENTS = f"""
    SELECT order_id, event_id, op, event_time, ingest_time, max(event_time) OVER earlier AS newest_seen,
        coalesce(max(if(op = 'd', event_time, NULL)) OVER earlier > event_time, false) AS after_delete
    FROM {HISTORY} WHERE {IS_VALID_WITH_TIME}
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY epoch_us(ingest_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY newest_seen > event_time"""

INGEST_STALLS = f"""
    SELECT stall_start, ingest_time AS stall_end,
        (epoch_us(ingest_time) - epoch_us(stall_start)) // 1000000 AS stall_seconds, catch_up_rows, catch_up_orders
    FROM (SELECT ingest_time, lag(ingest_time) OVER (ORDER BY ingest_time) AS stall_start,
            count(*) AS catch_up_rows, count(DISTINCT order_id) AS catch_up_orders
        FROM {HISTORY} GROUP BY ingest_time)
    WHERE ingest_time > stall_start + INTERVAL 5 MINUTE"""

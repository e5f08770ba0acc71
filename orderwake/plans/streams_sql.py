"""DuckDB SQL equivalents of the plans in ``streams``."""

from orderwake.plans.export_sql import (
    EVENT_FIELDS,
    HISTORY,
    IS_UPSERT_WITH_TIME,
    IS_VALID,
    MESSAGES,
    STATE,
    WINDOW_START,
    latest,
    versions,
)

_WATERMARK = f"(SELECT max(event_time) - INTERVAL 10 MINUTE FROM {MESSAGES})"
_WINDOWED = f"""(SELECT *, {WINDOW_START} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end
    FROM {MESSAGES})"""

STATUS_METRICS_STREAM = f"""
    SELECT window_start, window_end, status, count(*) AS order_count, sum(amount)::BIGINT AS total_amount
    FROM {_WINDOWED} WHERE window_end <= {_WATERMARK} GROUP BY ALL"""

STATUS_METRICS_RESTARTS = f"""
    WITH marks AS (
        SELECT batch_day, max(max(event_time)) OVER earlier - INTERVAL 10 MINUTE AS closed_until
        FROM {MESSAGES} GROUP BY batch_day
        WINDOW earlier AS (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT window_start, window_end, status, count(*) AS order_count, sum(amount)::BIGINT AS total_amount
    FROM {_WINDOWED} JOIN marks USING (batch_day)
    WHERE (closed_until IS NULL OR window_end > closed_until) AND window_end <= {_WATERMARK}
    GROUP BY ALL"""

STREAM_SLIDING_METRICS = f"""
    SELECT window_start, window_end, status, count(*) AS event_count, sum(amount)::BIGINT AS total_amount
    FROM (SELECT *, {WINDOW_START} - to_minutes(back) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
        FROM (SELECT event_time, status, amount, unnest(range(0, 60, 5)) AS back FROM {MESSAGES}))
    WHERE window_end <= {_WATERMARK} GROUP BY ALL"""

STREAM_USER_SESSIONS = f"""
    WITH used AS (
        SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS previous_time
        FROM {MESSAGES}
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND status IN ('CREATED', 'PAID')),
    numbered AS (
        SELECT *, count(*) FILTER (event_time > previous_time + INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY event_time) AS session_no
        FROM used)
    SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
        count(*) AS event_count, count(*) FILTER (status = 'PAID') AS paid_events,
        coalesce(sum(amount) FILTER (status = 'PAID'), 0)::BIGINT AS paid_amount
    FROM numbered GROUP BY user_id, session_no
    HAVING session_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM used)"""

STREAM_DEDUP_APPEND = f"""
    SELECT partition_id, msg_offset, {EVENT_FIELDS}
    FROM {MESSAGES} ANTI JOIN orders_bronze USING (order_id, event_id) WHERE {IS_VALID}
    QUALIFY row_number() OVER (PARTITION BY order_id, event_id ORDER BY broker_time, partition_id, msg_offset) = 1"""

STREAM_ENRICH_FROM_CURRENT = f"""
    SELECT partition_id, msg_offset, event_id, op, order_id,
        coalesce(m.user_id, s.user_id) AS user_id, coalesce(m.amount, s.amount) AS amount,
        m.status, m.event_time, s.order_id IS NOT NULL AS is_known, s.status AS snapshot_status
    FROM {MESSAGES} m LEFT JOIN {STATE} s USING (order_id) WHERE {IS_VALID}"""

_STATE_AND_MESSAGES = f"""(SELECT {EVENT_FIELDS} FROM {MESSAGES}
    UNION ALL SELECT last_event_id, 'u', order_id, user_id, amount, status, event_time FROM {STATE})"""

STREAM_STATE_WITH_TOMBSTONES = f"""
    SELECT order_id, user_id, amount, status, event_time, event_id AS last_event_id, op = 'd' AS is_deleted
    FROM {latest(_STATE_AND_MESSAGES)}"""

_CUMULATIVE_MESSAGES_BY_DAY = f"""(SELECT d.batch_day, {EVENT_FIELDS}
    FROM (SELECT DISTINCT batch_day FROM {MESSAGES}) d JOIN {MESSAGES} m ON m.batch_day <= d.batch_day)"""

STREAM_STATUS_TOTALS = f"""
    SELECT batch_day, status, count(*) AS live_orders, sum(amount)::BIGINT AS total_amount
    FROM {latest(_CUMULATIVE_MESSAGES_BY_DAY, per="batch_day, order_id")} WHERE op <> 'd' GROUP BY ALL"""

STREAM_LIVE_ORDER_METRICS = f"""
    SELECT window_start, window_end, status, sum(events)::BIGINT AS event_count,
        count(*) AS distinct_orders, sum(greatest_amount)::BIGINT AS order_amount
    FROM (SELECT window_start, window_end, status, order_id, count(*) AS events, max(amount) AS greatest_amount
        FROM {_WINDOWED} WHERE {IS_UPSERT_WITH_TIME} GROUP BY ALL)
    GROUP BY ALL"""

STREAM_PAYMENT_DEADLINE = f"""
    WITH used AS (SELECT * FROM {MESSAGES} WHERE {IS_UPSERT_WITH_TIME}),
    created AS (
        SELECT order_id, min(event_time) AS created_at, created_at + INTERVAL 30 MINUTE AS due_at
        FROM used WHERE status = 'CREATED' GROUP BY order_id)
    SELECT c.order_id, created_at, min(event_time) AS paid_at,
        CASE WHEN paid_at IS NOT NULL THEN 'paid'
            WHEN due_at < (SELECT max(event_time) FROM used) THEN 'overdue' ELSE 'pending' END AS outcome
    FROM created c LEFT JOIN used p
        ON p.order_id = c.order_id AND status = 'PAID' AND event_time BETWEEN created_at AND due_at
    GROUP BY c.order_id, created_at, due_at"""

ORDER_VERSIONS_INCREMENTAL = versions(
    f"(SELECT {EVENT_FIELDS} FROM {HISTORY} UNION ALL SELECT {EVENT_FIELDS} FROM {MESSAGES})"
)

PAYMENT_SHIPMENT_MATCHING = f"""
    WITH steps AS (
        SELECT order_id, amount, replace(status, 'DELIVERED', 'SHIPPING') AS step
        FROM (SELECT {EVENT_FIELDS} FROM {HISTORY} UNION ALL SELECT {EVENT_FIELDS} FROM {MESSAGES})
        WHERE {IS_UPSERT_WITH_TIME} AND status IN ('CREATED', 'PAID', 'SHIPPING', 'DELIVERED')
        QUALIFY row_number() OVER (
            PARTITION BY order_id, step ORDER BY event_time DESC, event_id DESC, amount DESC NULLS LAST) = 1)
    SELECT order_id, max(amount) FILTER (step = 'CREATED') AS ordered_amount,
        max(amount) FILTER (step = 'PAID') AS paid_amount, max(amount) FILTER (step = 'SHIPPING') AS shipped_amount,
        CASE WHEN bool_or(step = 'SHIPPING') AND NOT bool_or(step = 'PAID') THEN 'shipped_unpaid'
            WHEN count(DISTINCT amount) > 1 THEN 'amount_mismatch'
            WHEN NOT bool_or(step = 'CREATED') THEN 'not_created'
            WHEN NOT bool_or(step = 'SHIPPING') THEN 'not_shipped'
            ELSE 'matched' END AS finding
    FROM steps GROUP BY order_id"""

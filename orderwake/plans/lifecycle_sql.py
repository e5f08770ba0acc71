"""DuckDB reference queries for the ``lifecycle`` plans."""

from orderwake.plans.export_sql import (
    EARLIEST_FIRST,
    EVENT_FIELDS,
    HISTORY,
    IS_VALID_WITH_TIME,
    IS_UPSERT_WITH_TIME,
    latest,
)

_DISTINCT_UPSERTS = (
    f"(SELECT DISTINCT {EVENT_FIELDS} FROM {HISTORY} WHERE {IS_UPSERT_WITH_TIME})"
)


def _first_status_time_sql(status: str, start_time_col: str) -> str:
    return f"""(SELECT min(event_time) FROM writes w
        WHERE w.order_id = o.order_id AND w.status = '{status}' AND w.event_time >= o.{start_time_col})"""


ORDER_MILESTONES = f"""
    SELECT order_id,
        min(event_time) FILTER (status = 'CREATED') AS created_at,
        min(event_time) FILTER (status = 'PAID') AS paid_at,
        min(event_time) FILTER (status = 'SHIPPING') AS shipped_at,
        min(event_time) FILTER (status = 'DELIVERED') AS delivered_at,
        min(event_time) FILTER (status = 'CANCELLED') AS cancelled_at,
        max(event_time) AS last_event_at,
        coalesce(created_at <= paid_at AND paid_at <= shipped_at AND shipped_at <= delivered_at, false) AS is_complete
    FROM {_DISTINCT_UPSERTS} GROUP BY order_id"""

ORDER_FUNNEL_BY_DAY = f"""
    WITH writes AS {_DISTINCT_UPSERTS},
    creations AS (SELECT order_id, min(event_time) AS created_at FROM writes WHERE status = 'CREATED' GROUP BY ALL),
    payments AS (SELECT *, {_first_status_time_sql("PAID", "created_at")} AS paid_at FROM creations o),
    shipments AS (SELECT *, {_first_status_time_sql("SHIPPING", "paid_at")} AS shipped_at FROM payments o),
    endings AS (
        SELECT *, {_first_status_time_sql("DELIVERED", "shipped_at")} AS delivered_at,
            {_first_status_time_sql("CANCELLED", "created_at")} AS cancelled_at
        FROM shipments o)
    SELECT created_at::DATE AS created_day, count(*) AS created, count(paid_at) AS paid, count(shipped_at) AS shipped,
        count(delivered_at) AS delivered, count(cancelled_at) AS cancelled, delivered / created AS delivered_share
    FROM endings GROUP BY created_day"""

STATUS_TRANSITIONS = f"""
    SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS distinct_orders,
        avg(micros) / 1e6 AS mean_seconds,
        coalesce(from_status || '>' || to_status IN ('CREATED>PAID', 'PAID>SHIPPING', 'SHIPPING>DELIVERED'), false)
            AS is_forward_step
    FROM (SELECT order_id, status AS from_status, lead(status) OVER in_turn AS to_status,
            epoch_us(lead(event_time) OVER in_turn) - epoch_us(event_time) AS micros
        FROM {_DISTINCT_UPSERTS} WINDOW in_turn AS (PARTITION BY order_id ORDER BY {EARLIEST_FIRST}))
    WHERE micros IS NOT NULL GROUP BY from_status, to_status"""

STAGE_DURATION_PERCENTILES = f"""
    WITH orders AS ({ORDER_MILESTONES}),
    stages AS (
        SELECT 'payment' AS stage, created_at AS began, paid_at AS ended FROM orders
        UNION ALL SELECT 'dispatch', paid_at, shipped_at FROM orders
        UNION ALL SELECT 'transit', shipped_at, delivered_at FROM orders
        UNION ALL SELECT 'total', created_at, delivered_at FROM orders),
    days AS (
        SELECT stage, began::DATE AS start_day, count(*) AS order_count,
            list_sort(list((epoch_us(ended) - epoch_us(began)) // 1000000)) AS ascending
        FROM stages WHERE ended >= began GROUP BY ALL)
    SELECT stage, start_day, order_count,
        ascending[(order_count * 50 + 99) // 100] AS p50_seconds,
        ascending[(order_count * 90 + 99) // 100] AS p90_seconds,
        ascending[(order_count * 99 + 99) // 100] AS p99_seconds,
        ascending[order_count] AS max_seconds
    FROM days"""

TOP_USERS_PER_DAY = f"""
    WITH payments AS (
        SELECT * FROM {_DISTINCT_UPSERTS} WHERE status = 'PAID'
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY event_time, event_id, amount NULLS FIRST, user_id NULLS FIRST) = 1),
    payers AS (
        SELECT event_time::DATE AS paid_day, user_id, count(*) AS paid_orders, sum(amount)::BIGINT AS paid_amount
        FROM payments WHERE user_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
    SELECT paid_day, (row_number() OVER (PARTITION BY paid_day ORDER BY paid_amount DESC, user_id))::INT AS user_rank,
        user_id, paid_orders, paid_amount
    FROM payers QUALIFY user_rank <= 10"""

_CUMULATIVE_HISTORY_BY_DAY = f"""(SELECT * FROM (SELECT DISTINCT ingest_time::DATE AS report_day FROM {HISTORY})
    JOIN {HISTORY} ON event_time::DATE <= report_day)"""

DAILY_STATUS_BALANCES = f"""
    SELECT report_day, status, count(*) AS live_orders, sum(amount)::BIGINT AS total_amount
    FROM {latest(_CUMULATIVE_HISTORY_BY_DAY, IS_VALID_WITH_TIME, "report_day, order_id")} WHERE op <> 'd' GROUP BY ALL"""

USER_COHORT_RETENTION = f"""
    WITH creations AS (
        SELECT user_id, amount, event_time::DATE AS day FROM {_DISTINCT_UPSERTS} WHERE status = 'CREATED'
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY event_time, event_id, amount NULLS FIRST, user_id NULLS FIRST) = 1),
    users AS (SELECT user_id, min(day) AS cohort_day FROM creations WHERE user_id IS NOT NULL GROUP BY ALL),
    cohorts AS (SELECT cohort_day, count(*) AS cohort_users FROM users GROUP BY ALL)
    SELECT cohort_day, (day - cohort_day)::INT AS days_since, cohort_users, count(DISTINCT user_id) AS active_users,
        count(*) AS order_count, sum(amount)::BIGINT AS total_amount, active_users / cohort_users AS retention
    FROM creations JOIN users USING (user_id) JOIN cohorts USING (cohort_day)
    GROUP BY cohort_day, days_since, cohort_users"""

"""DuckDB reference queries for the ``metrics`` plans."""

from orderwake.plans.export_sql import HISTORY, WINDOW_START

_WINDOWED = f"""(SELECT *, {WINDOW_START} AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER earlier AS high_mark
    FROM {HISTORY} WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(ingest_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""

WINDOW_METRICS_BACKFILL = f"""
    SELECT window_start, window_end, status, count(*) AS order_count, sum(amount)::BIGINT AS total_amount
    FROM {_WINDOWED} GROUP BY ALL"""

METRICS_LATE_RESTATEMENT = f"""
    SELECT window_start, window_end, status, count(*) FILTER (NOT late) AS streamed_count,
        (sum(amount) FILTER (NOT late))::BIGINT AS streamed_amount,
        count(*) AS order_count, sum(amount)::BIGINT AS total_amount
    FROM (SELECT *, coalesce(window_end <= high_mark - INTERVAL 10 MINUTE, false) AS late FROM {_WINDOWED})
    GROUP BY window_start, window_end, status HAVING bool_or(late)"""

METRICS_ROLLUP = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, period_start, {status_expr == "NULL"} AS all_statuses, shown_status AS status,
        count(*) AS event_count, count(DISTINCT order_id) AS distinct_orders, sum(amount)::BIGINT AS total_amount
    FROM (SELECT *, {period_expr}::TIMESTAMP AS period_start, {status_expr}::VARCHAR AS shown_status FROM {HISTORY})
    WHERE event_time IS NOT NULL GROUP BY period_start, shown_status"""
    for grain, period_expr in (
        ("hour", "date_trunc('hour', event_time)"),
        ("day", "event_time::DATE"),
        ("all", "NULL"),
    )
    for status_expr in ("status", "NULL")
)

METRICS_ANOMALIES = f"""
    WITH hours AS (
        SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT ingest_time::DATE::TIMESTAMP AS day FROM {HISTORY})),
    grid AS (SELECT *, unnest(['CREATED', 'PAID', 'SHIPPING', 'DELIVERED', 'CANCELLED']) AS status FROM hours),
    counted AS (
        SELECT hour_start, status, count(ingest_time) AS event_count
        FROM grid LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM {HISTORY})
            USING (hour_start, status)
        GROUP BY ALL),
    based AS (SELECT *, median(event_count) OVER (PARTITION BY status, hour(hour_start)) AS baseline FROM counted),
    measured AS (
        SELECT *, median(abs(event_count - baseline)) OVER (PARTITION BY status, hour(hour_start)) AS spread FROM based)
    SELECT *, abs(event_count - baseline) > 5 * greatest(spread, 1) AS is_anomaly FROM measured"""

WATERMARK_DELAY_TRADEOFF = f"""
    WITH used AS {_WINDOWED}
    SELECT delay_minutes, count(event_time) AS dropped_events, coalesce(sum(amount), 0)::BIGINT AS dropped_amount,
        count(DISTINCT window_start) AS affected_windows,
        count(event_time) / nullif((SELECT count(*) FROM used), 0) AS dropped_share
    FROM (SELECT unnest([1, 5, 10, 30, 60, 360, 1440]) AS delay_minutes)
    LEFT JOIN used ON window_end <= high_mark - to_minutes(delay_minutes)
    GROUP BY delay_minutes"""

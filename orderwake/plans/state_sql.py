"""DuckDB SQL equivalents of the plans in ``state``, excluding wall-clock timestamp columns."""

from orderwake.plans.export_sql import (
    HISTORY,
    MESSAGES,
    STATE,
    change_feed_sql,
    latest,
    merge_steps_sql,
)
from orderwake.plans.ingestion_sql import CDC_INGEST_STREAM

_STATE_FIELDS = "order_id, s.user_id, s.amount, s.status, s.event_time, s.last_event_id"
_EVENT_AS_STATE_FIELDS = (
    "order_id, e.user_id, e.amount, e.status, e.event_time, e.event_id AS last_event_id"
)
_STATE_DIFFERS_FROM_EVENT = """((s.user_id, s.amount, s.status, s.event_time, s.last_event_id)
    IS DISTINCT FROM (e.user_id, e.amount, e.status, e.event_time, e.event_id))"""

PREVIEW_CURRENT_ORDERS = f"""
    SELECT (row_number() OVER (ORDER BY order_id))::INT AS row_no, * FROM {STATE} QUALIFY row_no <= 20"""

CURRENT_STATUS_SUMMARY = f"""
    SELECT status, count(*) AS live_orders, count(*) / sum(count(*)) OVER () AS order_share,
        sum(amount)::BIGINT AS total_amount, avg(amount) AS mean_amount, max(updated_at) AS last_updated_at
    FROM {STATE} GROUP BY status"""

STUCK_ORDERS = f"""
    SELECT order_id, user_id, amount, status, event_time, idle_micros // 3600000000 AS idle_hours
    FROM (SELECT *, epoch_us(max(updated_at) OVER ()) - epoch_us(event_time) AS idle_micros FROM {STATE})
    WHERE status IN ('CREATED', 'PAID', 'SHIPPING') AND (event_time IS NULL OR idle_micros > 48 * 3600000000)"""

USER_ORDER_SUMMARY = f"""
    SELECT user_id, count(*) AS order_count,
        count(*) FILTER (status IN ('CREATED', 'PAID', 'SHIPPING')) AS open_orders,
        count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
        count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
        coalesce(sum(amount) FILTER (status IS DISTINCT FROM 'CANCELLED'), 0)::BIGINT AS net_amount,
        max(event_time) AS last_event_time
    FROM {STATE} GROUP BY user_id"""

MERGE_CHANGE_FEED = change_feed_sql(MESSAGES)

MERGE_PENDING_MESSAGES = CDC_INGEST_STREAM

RECONCILE_CURRENT_WITH_HISTORY = f"""
    SELECT order_id,
        CASE WHEN s.order_id IS NULL THEN if(op <> 'd', 'missing', NULL)
            WHEN e.order_id IS NULL THEN 'not_in_history'
            WHEN op = 'd' THEN 'deleted'
            WHEN s.event_time IS NULL AND e.event_time IS NOT NULL THEN 'frozen'
            WHEN s.event_time < e.event_time THEN 'stale'
            WHEN {_STATE_DIFFERS_FROM_EVENT} THEN 'differs' END AS finding,
        last_event_id AS state_event_id, s.event_time AS state_event_time,
        event_id AS history_event_id, e.event_time AS history_event_time
    FROM {latest(HISTORY)} e FULL JOIN {STATE} s USING (order_id) WHERE finding IS NOT NULL"""

REBUILD_CURRENT_FROM_HISTORY = f"""
    WITH e AS {latest(HISTORY, "op IN ('c', 'u')")}
    SELECT {_EVENT_AS_STATE_FIELDS} FROM e UNION ALL SELECT {_STATE_FIELDS} FROM {STATE} s ANTI JOIN e USING (order_id)"""

_KEEP_STATE_ROW = """(e.order_id IS NULL
    OR (s.event_time IS NOT NULL AND (e.event_time IS NULL OR e.event_time < s.event_time)))"""

REPAIR_CURRENT_FROM_HISTORY = f"""
    WITH e AS {latest(HISTORY)}
    SELECT {_STATE_FIELDS}, false AS repaired FROM {STATE} s LEFT JOIN e USING (order_id) WHERE {_KEEP_STATE_ROW}
    UNION ALL
    SELECT {_EVENT_AS_STATE_FIELDS}, {_STATE_DIFFERS_FROM_EVENT} FROM e LEFT JOIN {STATE} s USING (order_id)
    WHERE NOT {_KEEP_STATE_ROW} AND op <> 'd'"""

REPLAY_HISTORY_BY_COMMIT = f"""{merge_steps_sql(f"(FROM {STATE} WHERE false)", HISTORY, "ingest_time")}
    SELECT s.{_STATE_FIELDS}, c.batch AS updated_at
    FROM final s JOIN changes c ON c.order_id = s.order_id AND c.step = s.written_in WHERE present"""

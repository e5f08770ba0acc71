"""DuckDB SQL fragments over the tables of an export, shared by the other ``*_sql`` modules.

The queries favour readability over speed and deliberately use different algorithms from the
Spark code. They use UTC regardless of the connection's time zone.
"""

EVENT_FIELDS = "event_id, op, order_id, user_id, amount, status, event_time"
IS_VALID = "(event_id IS NOT NULL AND op IS NOT NULL AND order_id IS NOT NULL)"
IS_VALID_WITH_TIME = f"({IS_VALID} AND event_time IS NOT NULL)"
IS_UPSERT_WITH_TIME = f"({IS_VALID_WITH_TIME} AND op <> 'd')"

LATEST_FIRST = """event_time DESC NULLS LAST, event_id DESC NULLS LAST, op DESC NULLS LAST,
    status DESC NULLS LAST, amount DESC NULLS LAST, user_id DESC NULLS LAST"""
EARLIEST_FIRST = LATEST_FIRST.replace("DESC NULLS LAST", "NULLS FIRST")

MISSING_FIELDS = """concat_ws(',', CASE WHEN event_id IS NULL THEN 'event_id' END,
    CASE WHEN op IS NULL THEN 'op' END, CASE WHEN order_id IS NULL THEN 'order_id' END)"""

WINDOW_START = "time_bucket(INTERVAL 5 MINUTE, event_time)"


def _to_utc_sql(table: str, *timestamp_columns: str) -> str:
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in timestamp_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _parse_json_sql(topic: str) -> str:
    return f"""(
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
        FROM (SELECT *, try(decode(msg_value)) AS text FROM {_to_utc_sql(topic, "broker_time")}))"""


def _extract_integer_sql(name: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{name}') LIKE '%BIGINT' THEN try_cast(doc ->> '$.{name}' AS BIGINT) END"


def _decode_topic_sql(topic: str) -> str:
    return rf"""(
        SELECT * EXCLUDE (text, time_text),
            broker_time::DATE AS batch_day,
            doc ->> '$.event_id' AS event_id,
            doc ->> '$.op' AS op,
            {_extract_integer_sql("order_id")} AS order_id,
            doc ->> '$.user_id' AS user_id,
            {_extract_integer_sql("amount")} AS amount,
            doc ->> '$.status' AS status,
            CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
                    THEN try_cast(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
            END AS event_time
        FROM (SELECT *, doc ->> '$.event_time' AS time_text FROM {_parse_json_sql(topic)}))"""


HISTORY = _to_utc_sql("orders_bronze", "event_time", "ingest_time")
STATE = _to_utc_sql("orders_current", "event_time", "updated_at")
MESSAGES = _decode_topic_sql("orders_raw")
DEAD_LETTERS = _decode_topic_sql("orders_dlq")


def latest(events: str, condition: str = IS_VALID, per: str = "order_id") -> str:
    """Build a subquery that selects the latest event matching ``condition`` in each group."""
    return f"""(SELECT * FROM {events} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {LATEST_FIRST}) = 1)"""


def merge_steps_sql(initial_state: str, events: str, batch: str) -> str:
    """Build a ``WITH`` clause whose ``steps`` CTE holds each order's state after every batch it appears in."""
    state_columns = ("user_id", "amount", "status", "event_time")
    return f"""WITH RECURSIVE
        changes AS MATERIALIZED (
            SELECT {EVENT_FIELDS}, {batch} AS batch, row_number() OVER (PARTITION BY order_id ORDER BY {batch}) AS step
            FROM {latest(events, per=f"order_id, {batch}")}),
        steps AS (
            SELECT order_id, 0::BIGINT AS step, '' AS action, s.order_id IS NOT NULL AS present,
                0::BIGINT AS written_in, user_id, amount, status, event_time, last_event_id
            FROM {initial_state} s FULL JOIN (SELECT DISTINCT order_id FROM changes) USING (order_id)
            UNION ALL
            SELECT s.order_id, c.step,
                CASE WHEN NOT s.present THEN if(c.op = 'd', 'ignore', 'insert')
                    WHEN c.event_time >= s.event_time THEN if(c.op = 'd', 'delete', 'update')
                    ELSE 'stale' END AS decision,
                decision IN ('insert', 'update', 'stale'),
                if(decision = 'stale', s.written_in, c.step),
                {", ".join(f"if(decision = 'stale', s.{name}, c.{name})" for name in state_columns)},
                if(decision = 'stale', s.last_event_id, c.event_id)
            FROM steps s JOIN changes c ON c.order_id = s.order_id AND c.step = s.step + 1),
        final AS (SELECT * FROM steps QUALIFY step = max(step) OVER (PARTITION BY order_id))"""


def change_feed_sql(events: str) -> str:
    """Build a query for the per-order change feed that merging ``events`` into the state table would produce."""
    return f"""
        SELECT order_id, event_id,
            CASE WHEN s.order_id IS NULL THEN if(op = 'd', 'ignore', 'insert')
                WHEN e.event_time IS NULL OR s.event_time IS NULL OR e.event_time < s.event_time THEN 'stale'
                ELSE if(op = 'd', 'delete', 'update') END AS action,
            s.status AS old_status, s.amount AS old_amount, s.event_time AS old_event_time,
            CASE WHEN action = 'stale' THEN s.status WHEN op <> 'd' THEN e.status END AS new_status,
            CASE WHEN action = 'stale' THEN s.amount WHEN op <> 'd' THEN e.amount END AS new_amount,
            CASE WHEN action = 'stale' THEN s.event_time WHEN op <> 'd' THEN e.event_time END AS new_event_time
        FROM {latest(events)} e LEFT JOIN {STATE} s USING (order_id)"""


def versions(events: str) -> str:
    """Build a query that derives the versioned order table (SCD Type 2) from ``events``."""
    return f"""
        SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY event_time) AS version_no,
            event_id, user_id, amount, status, event_time AS valid_from, valid_to
        FROM (SELECT *, lead(event_time) OVER (PARTITION BY order_id ORDER BY event_time) AS valid_to
            FROM {latest(events, IS_VALID_WITH_TIME, "order_id, event_time")})
        WHERE op <> 'd'"""

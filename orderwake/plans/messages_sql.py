"""DuckDB reference queries for the ``messages`` plans."""

from orderwake.plans.export_sql import (
    EVENT_FIELDS,
    HISTORY,
    IS_VALID,
    DEAD_LETTERS,
    MESSAGES,
    MISSING_FIELDS,
    change_feed_sql,
)

DECODE_EVENTS = f"SELECT partition_id, msg_offset, {EVENT_FIELDS}, {IS_VALID} AS is_valid FROM {MESSAGES}"

ENCODE_EVENTS = f"""
    SELECT order_id::VARCHAR AS msg_key,
        json_object('event_id', event_id, 'op', op, 'order_id', order_id, 'user_id', user_id, 'amount', amount,
            'status', status, 'event_time', strftime(event_time, '%Y-%m-%dT%H:%M:%S'))::VARCHAR AS msg_value
    FROM {HISTORY}"""

QUARANTINE_WITH_PAYLOAD = f"""
    SELECT partition_id, msg_offset, msg_key, broker_time,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable' ELSE {MISSING_FIELDS} END AS reason,
        hex(msg_value) AS payload_hex
    FROM {MESSAGES} WHERE NOT {IS_VALID}"""

DEAD_LETTER_REDRIVE = f"""
    WITH letters AS (
        SELECT *, order_id IS NOT NULL AND (op IS NOT NULL OR status IS NOT NULL) AS repairable FROM {DEAD_LETTERS})
    SELECT partition_id, msg_offset, 'parked' AS outcome, {EVENT_FIELDS} FROM letters WHERE NOT repairable
    UNION ALL
    SELECT partition_id, msg_offset, 'redriven', coalesce(event_id, 'dlq-' || partition_id || '-' || msg_offset),
        coalesce(op, if(status = 'CREATED', 'c', 'u')), order_id, user_id, amount, status, event_time
    FROM letters WHERE repairable"""

DEAD_LETTER_REDRIVE_PREVIEW = change_feed_sql(f"({DEAD_LETTER_REDRIVE})")

DEAD_LETTER_TRIAGE = f"""
    SELECT batch_day AS broker_day, {MISSING_FIELDS} AS missing_fields, count(*) AS letters,
        count(DISTINCT order_id) AS distinct_orders,
        count(DISTINCT order_id) FILTER (order_id NOT IN (SELECT order_id FROM orders_current)) AS unknown_orders,
        sum(amount)::BIGINT AS total_amount
    FROM {DEAD_LETTERS} GROUP BY ALL"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH fields AS (
        SELECT broker_time, key AS field_name,
            CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                WHEN 'DOUBLE' THEN 'decimal' ELSE lower(type) END AS json_kind
        FROM (SELECT broker_time, doc FROM {MESSAGES} WHERE doc IS NOT NULL), LATERAL json_each(doc))
    SELECT field_name, json_kind, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
        (field_name IN ('order_id', 'amount') AND json_kind IN ('integer', 'null'))
        OR (field_name IN ('event_id', 'op', 'user_id', 'status', 'event_time') AND json_kind IN ('string', 'null'))
            AS is_declared
    FROM fields GROUP BY field_name, json_kind"""

TOPIC_PARTITION_AUDIT = """
    WITH both_topics AS (
        SELECT 'orders_raw' AS topic_name, partition_id, msg_offset, msg_value FROM orders_raw
        UNION ALL SELECT 'orders_dlq', partition_id, msg_offset, msg_value FROM orders_dlq),
    gaps AS (
        SELECT *, coalesce(msg_offset - lag(msg_offset) OVER ascending - 1, 0) AS gap FROM both_topics
        WINDOW ascending AS (PARTITION BY topic_name, partition_id ORDER BY msg_offset))
    SELECT topic_name, partition_id, count(*) AS messages, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count, sum(gap)::BIGINT AS missing_offsets,
        max(gap) AS largest_gap, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS total_bytes
    FROM gaps GROUP BY ALL"""

TOPIC_KEY_AUDIT = f"""
    SELECT order_id, count(DISTINCT partition_id) AS partitions, count(*) AS messages,
        count(*) - count(msg_key) AS unkeyed, count(*) FILTER (msg_key <> order_id::VARCHAR) AS miskeyed
    FROM {MESSAGES} WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING partitions > 1 OR unkeyed + miskeyed > 0"""

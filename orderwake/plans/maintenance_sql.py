"""DuckDB reference queries for the ``maintenance`` plans, excluding compression-dependent statistics."""

from orderwake.plans.export_sql import EVENT_FIELDS, HISTORY, IS_VALID, MESSAGES, STATE

DAILY_TABLE_MAINTENANCE = f"""
    SELECT 'orders_bronze' AS table_name, count(DISTINCT date_trunc('hour', ingest_time)) AS files_before,
        nullif(count(*), 0) AS total_rows
    FROM {HISTORY}
    UNION ALL SELECT 'orders_current', count(DISTINCT date_trunc('hour', updated_at)), nullif(count(*), 0)
    FROM {STATE}"""

COMPACT_DURING_INGEST = f"""
    SELECT event_time::DATE AS event_day, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
        sum(amount)::BIGINT AS total_amount
    FROM (SELECT {EVENT_FIELDS} FROM {HISTORY} UNION ALL SELECT {EVENT_FIELDS} FROM {MESSAGES} WHERE {IS_VALID})
    GROUP BY ALL"""

TABLE_FILE_STATS = """
    SELECT table_name, count(*) AS file_count, sum(record_count)::BIGINT AS total_rows,
        sum(file_size_in_bytes)::BIGINT AS total_bytes
    FROM data_files GROUP BY table_name"""

COMPACTION_PLAN = """
    SELECT file_path, table_name, group_no, count(*) OVER together AS group_files,
        (sum(record_count) OVER together)::BIGINT AS group_rows,
        (sum(file_size_in_bytes) OVER together)::BIGINT AS group_bytes
    FROM (SELECT *, ((sum(file_size_in_bytes) OVER in_turn - file_size_in_bytes) // 65536)::BIGINT AS group_no
        FROM data_files WHERE file_size_in_bytes < 65536
        WINDOW in_turn AS (PARTITION BY table_name ORDER BY committed_at, file_path))
    WINDOW together AS (PARTITION BY table_name, group_no)
    QUALIFY group_files > 1"""

MERGE_FILE_OVERLAP = f"""
    SELECT file_path, record_count, file_size_in_bytes, count(order_id) AS pending_orders,
        count(order_id) > 0 AS must_read
    FROM data_files LEFT JOIN (SELECT DISTINCT order_id FROM {MESSAGES} WHERE {IS_VALID})
        ON order_id BETWEEN min_order_id AND max_order_id
    WHERE table_name = 'orders_current' GROUP BY ALL"""

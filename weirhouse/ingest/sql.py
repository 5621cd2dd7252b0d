"""DuckDB reference queries used to test the ingestion queries."""

from weirhouse.functions.sql import try_parse_date, try_parse_timestamp

ORDER_EVENTS_PARALLEL_EXTRACT = "SELECT id, order_id, status, ts FROM order_events"

POLL_CAPTURE_LANDING = """
SELECT feed, account_id, date_trunc('second', fetched_at) AS captured_at,
    fetched_at::DATE AS capture_date, body
FROM api_responses
WHERE feed IN ('weather', 'repo_events') AND http_status = 200
    AND json_type(TRY_CAST(body AS JSON)) IN ('OBJECT', 'ARRAY')
QUALIFY response_id = max(response_id) OVER (PARTITION BY feed, account_id, captured_at)
"""

API_DAY_WINDOWS = """
WITH days AS (
    SELECT feed, account_id, if(feed = 'quakes', 'UTC', 'Europe/Moscow') AS feed_zone,
        unnest(range(min(request_day), DATE '2024-07-17', INTERVAL 1 DAY)) AS midnight
    FROM api_responses WHERE feed IN ('quakes', 'activities') GROUP BY feed, account_id)
SELECT feed, account_id, midnight::DATE AS request_day,
    epoch(timezone(feed_zone, midnight))::BIGINT AS after_epoch,
    epoch(timezone(feed_zone, midnight + INTERVAL 1 DAY))::BIGINT AS before_epoch,
    strftime(midnight, '%Y/%m/%d') AS day_path
FROM days
"""

TOPIC_OFFSET_RANGE_REPLAY = """
SELECT topic, msg_partition, msg_offset, msg_time, decode(msg_key) AS key_text,
    decode(msg_value) AS value_text
FROM topic_messages
WINDOW part AS (PARTITION BY topic, msg_partition)
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= '2024-07-01') OVER part
    AND (msg_offset < min(msg_offset) FILTER (msg_time >= '2024-07-08') OVER part) IS NOT FALSE
"""

LOAD_CURSOR_UPSERT = f"""
WITH cursors AS (
    SELECT datamart_name AS table_name, {try_parse_date("load_date")} AS max_date,
        {try_parse_timestamp("created_at")} AS updated_at
    FROM mart_load_log WHERE max_date IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY updated_at DESC, max_date DESC) = 1)
SELECT table_name, coalesce(max_date, DATE '2024-07-10') AS max_date, updated_at
FROM (SELECT datamart_name AS table_name FROM mart_load_log UNION SELECT 'earthquake')
LEFT JOIN cursors USING (table_name)
WHERE table_name IS NOT NULL
"""

"""DuckDB reference SQL that defines the expected results of the order queries in tests."""

from weirhouse.functions.sql import envelopes, json_field, deduplicated_envelopes

ENVELOPES = envelopes("order_events")
FIRST_ENVELOPES = deduplicated_envelopes("order_events")

_FIELDS = {"id": "BIGINT", "order_id": "BIGINT", "status": "VARCHAR", "ts": "BIGINT"}


def row_fields_sql(image: str, prefix: str = "") -> str:
    """Build the SELECT list that extracts typed fields from a JSON row image."""
    return ", ".join(
        f"{json_field(image, name, sql_type)} AS {prefix}{name}"
        for name, sql_type in _FIELDS.items()
    )


def _merged(changes: str, condition: str) -> str:
    return f"""
        WITH last_changes AS (
            SELECT * FROM {changes} WHERE id IS NOT NULL AND {condition}
            QUALIFY row_number() OVER (
                PARTITION BY id ORDER BY msg_offset DESC, msg_partition DESC) = 1)
        SELECT * FROM order_events ANTI JOIN last_changes USING (id)
        UNION ALL
        SELECT id, order_id, status, make_timestamp(ts)
        FROM (SELECT {row_fields_sql("after")} FROM last_changes WHERE after IS NOT NULL)"""


ORDER_LATEST_EVENT = """
SELECT order_id, id, status, ts, count(*) OVER (PARTITION BY order_id) AS events
FROM order_events
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC NULLS LAST, id DESC) = 1
"""

ORDER_NEWEST_EVENTS = """
SELECT (row_number() OVER (ORDER BY ts DESC NULLS LAST, id DESC))::INTEGER AS position, *
FROM order_events ORDER BY position LIMIT 100
"""

ORDER_STATUS_ADVANCE = """
SELECT id, order_id, coalesce(next_status, status) AS status,
    if(next_status IS NULL, ts, TIMESTAMP '2024-06-17') AS ts
FROM (
    SELECT *, CASE WHEN id % 5 <> 0 THEN NULL WHEN status = 'created' THEN 'processing'
        WHEN status = 'processing' THEN 'shipped' WHEN status = 'shipped' THEN 'delivered'
        END AS next_status
    FROM order_events)
"""

ORDER_DELETE_NEWEST = (
    "SELECT * FROM order_events ORDER BY ts DESC NULLS LAST, id DESC OFFSET 1"
)

ORDER_CHANGES_DECODE = f"""
SELECT msg_partition, msg_offset, op, ts_ms, {row_fields_sql("before", "before_")},
    {row_fields_sql("after", "after_")}, envelope IS NULL AS is_corrupt,
    CASE WHEN is_corrupt THEN decode(msg_value) END AS corrupt_text
FROM {ENVELOPES}
"""

ORDER_EVENTS_MERGE_CHANGES = _merged(ENVELOPES, "true")

ORDER_TABLE_AS_OF = _merged(FIRST_ENVELOPES, "epoch_ms(ts_ms) <= '2024-07-01'")

ORDER_STATUS_HISTORY = f"""
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY msg_offset, msg_partition))::INTEGER AS version,
    {json_field("after", "order_id", "BIGINT")} AS order_id, {json_field("after", "status")} AS status,
    epoch_ms(ts_ms) AS valid_from, valid_to, ended_by
FROM (
    SELECT *, epoch_ms(lead(ts_ms) OVER by_id) AS valid_to,
        lead(if(after IS NULL, 'delete', 'update')) OVER by_id AS ended_by
    FROM {FIRST_ENVELOPES} WHERE id IS NOT NULL
    WINDOW by_id AS (PARTITION BY id ORDER BY msg_offset, msg_partition))
WHERE after IS NOT NULL
"""

ORDER_CHANGE_CHAIN_CHECK = f"""
WITH initial AS (
    SELECT id, json_object('order_id', order_id, 'status', status, 'ts', epoch_us(ts)) AS stored
    FROM order_events),
chained AS (
    SELECT *, if(row_number() OVER by_id = 1, stored, lag(after) OVER by_id) AS known
    FROM {FIRST_ENVELOPES} LEFT JOIN initial USING (id) WHERE id IS NOT NULL
    WINDOW by_id AS (PARTITION BY id ORDER BY msg_offset, msg_partition))
SELECT msg_partition, msg_offset, id, op,
    CASE WHEN before IS NULL AND known IS NOT NULL THEN 'unexpected_insert'
        WHEN before IS NOT NULL AND known IS NULL THEN 'unknown_row'
        WHEN (b_order_id, b_status, b_ts) IS DISTINCT FROM (k_order_id, k_status, k_ts)
        THEN 'stale_before' END AS problem
FROM (SELECT *, {row_fields_sql("before", "b_")}, {row_fields_sql("known", "k_")} FROM chained)
WHERE problem IS NOT NULL
"""

ORDER_STATUS_TRANSITIONS = f"""
SELECT from_status, to_status, count(*) AS updates, count(to_ts - from_ts) AS timed,
    avg((to_ts - from_ts) / 1e6) AS avg_wait_seconds,
    max((to_ts - from_ts) / 1e6) AS max_wait_seconds
FROM (
    SELECT {row_fields_sql("before", "from_")}, {row_fields_sql("after", "to_")}
    FROM {FIRST_ENVELOPES} WHERE before IS NOT NULL AND after IS NOT NULL)
GROUP BY ALL
"""

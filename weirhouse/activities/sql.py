"""DuckDB reference SQL that computes the expected results for the activity query tests."""

from weirhouse.functions.sql import (
    elements,
    json_field,
    try_parse_json,
    latest_pages_sql,
)

PAGE_ELEMENTS = elements(latest_pages_sql("activities"))
LOCAL_START = (
    f"TRY_CAST(rtrim({json_field('element', 'start_date_local')}, 'Z') AS TIMESTAMP)"
)

_ID = json_field("element", "id", "BIGINT")
_KUDOS = json_field("element", "kudos_count", "BIGINT")
_MESSAGES = f"""(
    SELECT *, {try_parse_json("decode(msg_value)", "OBJECT")} AS element
    FROM topic_messages WHERE topic = 'activities' AND element IS NOT NULL)"""


def _latest_activities_sql(source: str, order: str) -> str:
    return f"""(
        SELECT *, {_ID} AS activity_id, {_KUDOS} AS kudos,
            ({json_field("element", "name")}, {json_field("element", "sport_type")},
                {json_field("element", "start_date_local")},
                {json_field("element", "moving_time", "BIGINT")}, kudos) AS compared
        FROM {source} WHERE activity_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY {order}) = 1)"""


_LATEST_FROM_PAGES = _latest_activities_sql(
    PAGE_ELEMENTS, "response_id DESC, place_in_body DESC"
)

ACTIVITIES_TOPIC_DUMP = f"""
SELECT {_ID} AS id, {json_field("element", "name")} AS name,
    {json_field("element", "sport_type")} AS sport_type,
    {json_field("element", "start_date_local")} AS start_date_local,
    {json_field("element", "distance", "DOUBLE")} AS distance, {_KUDOS} AS kudos_count,
    {json_field("element", "map.summary_polyline")} AS summary_polyline
FROM {_MESSAGES}
"""

ACTIVITIES_WEEKLY_TOTALS = f"""
SELECT *, distance_meters / nullif(moving_seconds, 0) AS speed_mps
FROM (
    SELECT account_id, date_trunc('week', {LOCAL_START})::DATE AS week_start,
        {json_field("element", "sport_type")} AS activity_type, count(*) AS activities,
        coalesce(sum({json_field("element", "moving_time", "BIGINT")}), 0)::BIGINT AS moving_seconds,
        coalesce(sum({json_field("element", "distance", "DOUBLE")}), 0) AS distance_meters,
        coalesce(sum({json_field("element", "total_elevation_gain", "DOUBLE")}), 0)
            AS elevation_gain_meters
    FROM {_LATEST_FROM_PAGES} GROUP BY ALL)
"""

ACTIVITIES_SOURCE_RECONCILIATION = f"""
WITH p AS {_LATEST_FROM_PAGES}, t AS {_latest_activities_sql(_MESSAGES, "msg_offset DESC, msg_partition DESC")}
SELECT activity_id,
    CASE WHEN t.activity_id IS NULL THEN 'pages_only' WHEN p.activity_id IS NULL THEN 'topic_only'
        WHEN p.compared IS NOT DISTINCT FROM t.compared THEN 'same' ELSE 'different' END AS verdict,
    p.kudos AS pages_kudos, t.kudos AS topic_kudos
FROM p FULL JOIN t USING (activity_id)
"""

ACTIVITIES_SCHEMA_DRIFT = f"""
WITH objects AS (FROM {PAGE_ELEMENTS} WHERE json_type(element) = 'OBJECT'),
fields AS (
    SELECT request_day, e.key AS field_name, e.type AS kind FROM objects, json_each(element) e)
SELECT request_day, field_name, records, count(kind) AS with_field,
    count(*) FILTER (kind = 'NULL') AS with_null, first_seen
FROM (SELECT request_day, count(*) AS records FROM objects GROUP BY ALL)
CROSS JOIN (SELECT field_name, min(request_day) AS first_seen FROM fields GROUP BY ALL)
LEFT JOIN fields USING (request_day, field_name)
GROUP BY ALL
"""

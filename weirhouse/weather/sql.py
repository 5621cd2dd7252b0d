"""DuckDB reference SQL that produces the expected results for the weather query tests."""

from weirhouse.functions.sql import json_field, try_parse_json, try_parse_timestamp

_TIME = json_field("poll", "current_weather.time")


def _numeric_field(name: str) -> str:
    path = f"current_weather.{name}"
    is_number = f"json_type(poll, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN {json_field('poll', path, 'DOUBLE')} END"


WEATHER_HOURLY_SERIES = f"""
WITH readings AS (
    SELECT account_id, {try_parse_timestamp(f"(replace({_TIME}, 'T', ' ') || ':00')")} AS read_at,
        {_numeric_field("temperature")} AS degrees, {_numeric_field("windspeed")} AS wind
    FROM (
        SELECT *, {try_parse_json("body", "OBJECT")} AS poll
        FROM api_responses WHERE feed = 'weather' AND http_status = 200)
    WHERE contains({_TIME}, 'T') AND read_at IS NOT NULL AND degrees IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id, read_at)),
hours AS (
    SELECT account_id, date_trunc('hour', read_at) AS hour, count(*) AS readings,
        avg(degrees) AS degrees, max(wind) AS wind
    FROM readings GROUP BY ALL),
grid AS (
    SELECT account_id, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY account_id)
SELECT g.account_id, hour_start, if(a.hour = b.hour, a.readings, 0) AS readings,
    a.degrees + if(a.hour = b.hour, 0, (b.degrees - a.degrees)
        * epoch(hour_start - a.hour) / epoch(b.hour - a.hour)) AS temperature,
    if(a.hour = b.hour, a.wind, NULL) AS max_windspeed
FROM grid g
ASOF JOIN hours a ON g.account_id = a.account_id AND hour_start >= a.hour
ASOF JOIN hours b ON g.account_id = b.account_id AND hour_start <= b.hour
"""

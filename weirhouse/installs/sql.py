"""DuckDB reference queries used to test the install reports."""

from weirhouse.functions.sql import normalize_text

INSTALLS_DAILY_REPORT = f"""
SELECT ts::DATE AS event_date, coalesce(nullif({normalize_text("os")}, ''), 'unknown') AS platform,
    count(*) AS installs, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (ts::DATE = first_ts::DATE) AS new_users
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS first_ts FROM app_installs)
WHERE ts IS NOT NULL
GROUP BY ALL
"""

INSTALLS_HOURLY_GRID = """
WITH grid AS (
    SELECT range AS hours_back, unnest(['iOS', 'Android']) AS os,
        TIMESTAMP '2024-07-17 00:00:00' - to_hours(range) AS hour_start
    FROM range(1000))
SELECT hours_back, grid.os, hour_start, hour_start::DATE AS dt,
    strftime(hour_start, '%Y%m')::INTEGER AS month_key, count(ts) AS installs
FROM grid LEFT JOIN app_installs i ON i.os = grid.os AND date_trunc('hour', ts) = hour_start
GROUP BY ALL
"""

"""DuckDB reference queries used to test the monitoring reports."""

from weirhouse.functions.sql import try_parse_date

LOAD_LOG_HEALTH = f"""
WITH logged AS (
    SELECT datamart_name, {try_parse_date("load_date")} AS load_day, count(*) AS runs,
        first(total_rows ORDER BY created_at DESC NULLS LAST, total_rows DESC NULLS LAST)
            AS total_rows
    FROM (SELECT DISTINCT * FROM mart_load_log)
    WHERE datamart_name IS NOT NULL AND load_day IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT datamart_name,
        unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::DATE AS load_day
    FROM logged GROUP BY datamart_name)
SELECT *, CASE WHEN total_rows IS NULL THEN 'missing'
    WHEN 2 * total_rows::HUGEINT < previous_rows THEN 'drop'
    WHEN total_rows > 2 * previous_rows::HUGEINT THEN 'spike' ELSE 'ok' END AS verdict
FROM (
    SELECT datamart_name, load_day AS load_date, coalesce(runs, 0) AS runs, total_rows,
        lag(total_rows IGNORE NULLS) OVER (PARTITION BY datamart_name ORDER BY load_day)
            AS previous_rows
    FROM calendar LEFT JOIN logged USING (datamart_name, load_day))
"""

API_FETCH_GAPS = """
WITH asked AS (
    SELECT feed, account_id, request_day, count(*) AS attempts,
        json_type(TRY_CAST(arg_max_null(body, response_id) FILTER (http_status = 200) AS JSON))
            IN ('OBJECT', 'ARRAY') AS good
    FROM api_responses WHERE feed IN ('quakes', 'activities') AND page = 1
    GROUP BY feed, account_id, request_day),
calendar AS (
    SELECT feed, account_id, unnest(
        generate_series(min(request_day), max(request_day), INTERVAL 1 DAY))::DATE AS request_day
    FROM asked GROUP BY feed, account_id)
SELECT feed, account_id, min(request_day) AS gap_start, max(request_day) AS gap_end,
    count(*)::INTEGER AS gap_days, coalesce(sum(attempts), 0)::BIGINT AS attempts
FROM (
    SELECT *, request_day
        - (row_number() OVER (PARTITION BY feed, account_id ORDER BY request_day))::INT AS run
    FROM calendar LEFT JOIN asked USING (feed, account_id, request_day) WHERE good IS NOT TRUE)
GROUP BY feed, account_id, run
"""

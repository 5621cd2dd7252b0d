"""DuckDB reference SQL that defines the expected results of the card queries in tests."""

from weirhouse.functions.sql import readable, try_parse_date, try_parse_timestamp

ALL_LINES = "true"
ON_TIME_LINES = "file_name = '<prefix>' || load_date || '.csv'"

_AMOUNT = readable("amount", "DECIMAL(12,2)")

VALID_TRANSACTIONS = f"""(
    SELECT card_num, {try_parse_timestamp("transaction_datetime")} AS transaction_time, {_AMOUNT} AS amount,
        load_date, file_name
    FROM card_transactions WHERE card_num IS NOT NULL AND transaction_time IS NOT NULL)"""

VALID_STATUSES = f"""(
    SELECT card_num, {try_parse_timestamp("datetime")} AS status_time, status
    FROM card_statuses WHERE status_time IS NOT NULL)"""


def mart_rows_sql(predicate: str) -> str:
    """Return SQL for the mart, including `status`, built from feed rows matching `predicate`.

    `<prefix>` in the predicate is replaced with each feed's file name prefix.
    """
    return f"""(
        WITH firsts AS MATERIALIZED (
            SELECT load_date, card_num, card_num_md5, status, amount
            FROM (
                FROM {VALID_TRANSACTIONS} WHERE {predicate.replace("<prefix>", "transactions_")}
                QUALIFY rank() OVER (
                    PARTITION BY load_date, card_num ORDER BY transaction_time) = 1)
            JOIN (FROM card_statuses WHERE {predicate.replace("<prefix>", "cards_status_")})
                USING (load_date, card_num))
        SELECT load_date, card_num, status, card_order_dt, url, cookie,
            coalesce(max(amount) > 300, false) AS transaction_level,
            coalesce(status = 'выдана', false) AS status_flag
        FROM firsts JOIN (FROM card_orders WHERE {predicate.replace("<prefix>", "cards_")})
            USING (load_date, card_num_md5)
        WHERE {try_parse_date("load_date")} IS NOT NULL
        GROUP BY load_date, card_num, status, card_order_dt, url, cookie)"""


def mart_sql(predicate: str) -> str:
    """Return SQL that projects `mart_rows_sql` onto the mart's output schema."""
    return f"""
        SELECT card_order_dt, card_num, cookie, url, transaction_level, status_flag,
            load_date AS partition_date, load_date
        FROM {mart_rows_sql(predicate)}"""


def file_dates_sql(table: str, prefix: str) -> str:
    """Return SQL for the distinct `file_date` values parsed from a feed's file names."""
    return f"""(
        SELECT DISTINCT {try_parse_date(f"file_name[{len(prefix) + 1}:-5]")} AS file_date FROM {table}
        WHERE file_name = '{prefix}' || file_date || '.csv')"""


def _feed_validation_sql(
    table: str, key_is_valid: str, time_column: str, value_is_valid: str
) -> str:
    return f"""
        SELECT '{table}' AS feed, file_name,
            CASE WHEN {try_parse_date("load_date")} IS NULL THEN 'bad_load_date'
                WHEN NOT ends_with(file_name, load_date || '.csv') THEN 'wrong_file'
                WHEN ({key_is_valid}) IS NOT TRUE THEN 'bad_key'
                WHEN {try_parse_timestamp(time_column)} IS NULL THEN 'bad_time'
                WHEN ({value_is_valid}) IS NOT TRUE THEN 'bad_value'
                WHEN row_number() OVER (PARTITION BY whole_line) > 1 THEN 'repeat'
                ELSE 'ok' END AS verdict
        FROM {table} whole_line"""


DEBIT_CARD_MART = mart_sql(ALL_LINES)

DEBIT_CARD_MART_RESTATEMENT = f"""
SELECT load_date::DATE AS load_date, count(old_level) AS old_rows, count(new_level) AS new_rows,
    count(*) FILTER (old_level IS NULL) AS added_rows,
    count(*) FILTER (old_level <> new_level) AS changed_rows,
    added_rows + changed_rows > 0 AS restated
FROM (
    SELECT load_date, max(transaction_level) FILTER (is_old) AS old_level,
        max(transaction_level) FILTER (NOT is_old) AS new_level
    FROM (
        SELECT *, true AS is_old FROM {mart_rows_sql(ON_TIME_LINES)}
        UNION ALL SELECT *, false FROM {mart_rows_sql(ALL_LINES)})
    GROUP BY load_date, card_num, status, card_order_dt, url, cookie)
GROUP BY 1
"""

TRANSACTIONS_LOAD_AUDIT = f"""
SELECT 'card_transactions' AS datamart_name, load_date, count(*) AS total_rows, created_at
FROM (
    SELECT load_date, '2024-07-16 23:00:00' AS created_at FROM card_transactions
    WHERE file_name = 'transactions_' || load_date || '.csv'
    UNION ALL SELECT load_date, '2024-07-17 12:00:00' FROM card_transactions)
WHERE {try_parse_date("load_date")} IS NOT NULL
GROUP BY load_date, created_at
"""

CARD_FEED_MANIFEST = f"""
WITH o AS {file_dates_sql("card_orders", "cards_")},
s AS {file_dates_sql("card_statuses", "cards_status_")},
t AS {file_dates_sql("card_transactions", "transactions_")},
bounds AS (
    SELECT coalesce((SELECT min(file_date) FROM o), DATE '2024-08-01') AS start_date,
        (SELECT max(file_date) FROM (FROM o UNION FROM s UNION FROM t)) AS end_date)
SELECT file_date, start_date, file_date IN (FROM o) AS has_orders,
    file_date IN (FROM s) AS has_statuses, file_date IN (FROM t) AS has_transactions,
    file_date IN (FROM o INTERSECT FROM s INTERSECT FROM t) AS ready
FROM (
    SELECT start_date, unnest(
        generate_series(start_date, greatest(start_date, end_date), INTERVAL 1 DAY)
    )::DATE AS file_date
    FROM bounds)
"""

_CARD_IS_VALID = "regexp_full_match(card_num, '[0-9]{16}')"
_LINE_CHECKS = (
    (
        "card_orders",
        "regexp_full_match(card_num_md5, '[0-9a-f]{32}')",
        "card_order_dt",
        "true",
    ),
    (
        "card_statuses",
        f"{_CARD_IS_VALID} AND card_num_md5 = md5(card_num)",
        "datetime",
        "status IN ('выдана', 'не выдана')",
    ),
    (
        "card_transactions",
        _CARD_IS_VALID,
        "transaction_datetime",
        f"{_AMOUNT} IS NOT NULL",
    ),
)

CARD_FEED_VALIDATION = f"""
SELECT feed, file_name, verdict, count(*) AS line_count
FROM ({" UNION ALL ".join(_feed_validation_sql(*checks) for checks in _LINE_CHECKS)})
GROUP BY ALL
"""

CARD_FIRST_TRANSACTIONS = f"""
SELECT card_num, transaction_time, amount, load_date FROM {VALID_TRANSACTIONS}
QUALIFY rank() OVER (PARTITION BY card_num ORDER BY transaction_time) = 1
"""

CARD_ORDERS_WITH_STATUSES = """
SELECT o.card_num_md5, card_order_dt, url, cookie, o.load_date, card_num, status,
    datetime AS status_datetime, s.card_num_md5 IS NOT NULL AS matched
FROM card_orders o LEFT JOIN card_statuses s ON o.card_num_md5 = s.card_num_md5
"""

CARD_STATUS_AT_TRANSACTION = f"""
SELECT t.card_num, transaction_time, amount, status, status_time,
    coalesce(status = 'выдана', false) AS issued
FROM {VALID_TRANSACTIONS} t
ASOF LEFT JOIN (
    SELECT card_num, status_time, max(status) AS status FROM {VALID_STATUSES} GROUP BY ALL) s
    ON t.card_num = s.card_num AND transaction_time >= status_time
"""

CARD_ORDER_FUNNEL = f"""
SELECT regexp_extract(url, '^[^?#]*') AS page, count(DISTINCT o.card_num_md5) AS ordered,
    count(DISTINCT s.card_num_md5) AS issued,
    count(DISTINCT s.card_num_md5) FILTER (t.card_num IS NOT NULL) AS used,
    count(DISTINCT s.card_num_md5) FILTER (amount > 300) AS over_300
FROM card_orders o
LEFT JOIN card_statuses s ON o.card_num_md5 = s.card_num_md5 AND status = 'выдана'
LEFT JOIN ({CARD_FIRST_TRANSACTIONS}) t ON s.card_num = t.card_num
WHERE o.card_num_md5 IS NOT NULL
GROUP BY page
"""

CARD_ROLLING_SPEND = f"""
SELECT DISTINCT card_num, transaction_time, count(*) OVER last_day AS transactions_24h,
    coalesce(sum(amount) OVER last_day, 0)::DECIMAL(22,2) AS amount_24h
FROM {VALID_TRANSACTIONS}
WINDOW last_day AS (
    PARTITION BY card_num ORDER BY transaction_time
    RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
"""

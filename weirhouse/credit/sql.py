"""DuckDB reference SQL that computes the expected results for the credit query tests."""

from weirhouse.functions.sql import envelopes, json_field, normalize_text

LEAD_ENVELOPES = envelopes("credit_leads")

_VALUE_COLUMNS = (
    "product_id",
    "user_id",
    "requested_amount",
    "status",
    "created_date",
    "metadata",
)
_SNAPSHOT_DATES = """(
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt, lead(dt) OVER (ORDER BY dt) AS next_dt,
        row_number() OVER (ORDER BY dt) AS day_number
    FROM (SELECT DISTINCT dt FROM application_snapshots))"""


def snapshot_sql(table: str, as_of: str = "9999-12-31") -> str:
    """Build a subquery for a table's latest snapshot on or before `as_of`."""
    return f"(SELECT * FROM {table} WHERE dt = (SELECT max(dt) FROM {table} WHERE dt <= '{as_of}'))"


def lead_amount_sql(image: str) -> str:
    """Build SQL that decodes a row image's base64 amount (up to 14 bytes) to a decimal."""
    hex_digits = f"nullif(hex(TRY(from_base64({json_field(image, 'amount')}))), '')"
    nibbles = f"list_transform(string_split({hex_digits}, ''), lambda d: ('0x' || d)::INT::HUGEINT)"
    sign = f"if({hex_digits} >= '8', -1, 0)::HUGEINT"
    unscaled = f"list_reduce({nibbles}, lambda total, d: total * 16 + d, {sign})"
    return f"TRY_CAST(TRY_CAST({unscaled} AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))"


APPLICATIONS_UPSERT = """
SELECT * RENAME (dt AS last_dt) FROM application_snapshots
QUALIFY dt = max(dt) OVER (PARTITION BY app_id)
"""

APPLICATIONS_HISTORY = f"""
SELECT app_id, {", ".join(_VALUE_COLUMNS)}, min(dt) AS valid_from, arg_max_null(next_dt, dt) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT *, day_number
        - row_number() OVER (PARTITION BY app_id, {", ".join(_VALUE_COLUMNS)} ORDER BY dt) AS stretch
    FROM application_snapshots JOIN {_SNAPSHOT_DATES} USING (dt))
GROUP BY app_id, {", ".join(_VALUE_COLUMNS)}, stretch
"""

APPLICATIONS_CHANGE_FEED = f"""
WITH dated AS (SELECT * FROM application_snapshots JOIN {_SNAPSHOT_DATES} USING (dt))
SELECT coalesce(a.app_id, b.app_id) AS app_id, coalesce(a.dt, b.next_dt) AS dt,
    CASE WHEN a.day_number = 1 THEN 'r' WHEN b.app_id IS NULL THEN 'c'
        WHEN a.app_id IS NULL THEN 'd'
        WHEN {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in _VALUE_COLUMNS)} THEN 'u'
        END AS op,
    {", ".join(f"b.{name} AS before_{name}" for name in _VALUE_COLUMNS)},
    {", ".join(f"a.{name} AS after_{name}" for name in _VALUE_COLUMNS)}
FROM dated a
FULL JOIN (FROM dated WHERE next_dt IS NOT NULL) b ON a.app_id = b.app_id AND a.dt = b.next_dt
WHERE op IS NOT NULL
"""

APPLICATIONS_SUMMARY_REFRESH = f"""
WITH totals AS (
    SELECT dt, next_dt, product_id, status, count(*) AS n, sum(requested_amount) AS amount
    FROM application_snapshots JOIN {_SNAPSHOT_DATES} USING (dt) GROUP BY ALL)
SELECT coalesce(a.dt, b.next_dt) AS dt, coalesce(a.product_id, b.product_id) AS product_id,
    coalesce(a.status, b.status) AS status, coalesce(a.n, 0) AS total_applications,
    coalesce(a.amount, 0)::DECIMAL(25,2) AS total_amount,
    total_applications - coalesce(b.n, 0) AS applications_delta,
    (total_amount - coalesce(b.amount, 0))::DECIMAL(25,2) AS amount_delta
FROM totals a FULL JOIN (FROM totals WHERE next_dt IS NOT NULL) b
    ON a.dt = b.next_dt AND a.product_id IS NOT DISTINCT FROM b.product_id
    AND a.status IS NOT DISTINCT FROM b.status
"""

APPLICATIONS_UNMATCHED_AUDIT = """
SELECT dt, verdict, count(*) AS applications, count(DISTINCT product_id) AS products,
    sum(requested_amount)::DECIMAL(25,2) AS total_amount
FROM (
    SELECT *, CASE WHEN product_id IS NULL THEN 'no_product'
        WHEN product_id IN (SELECT product_id FROM product_snapshots p WHERE p.dt = a.dt)
        THEN 'matched'
        WHEN product_id IN (SELECT product_id FROM product_snapshots) THEN 'other_day'
        ELSE 'unknown_product' END AS verdict
    FROM application_snapshots a)
GROUP BY ALL
"""

APPLICATIONS_SALTED_TOTALS = """
SELECT dt, product_id, status, count(*) AS total_applications,
    sum(requested_amount)::DECIMAL(25,2) AS total_amount
FROM application_snapshots GROUP BY ALL
"""

CREDIT_LEAD_CHANGES_DECODE = f"""
SELECT msg_partition, msg_offset, op, id, {json_field("image", "user_id", "BIGINT")} AS user_id,
    {json_field("image", "bank_name")} AS bank_name, {json_field("image", "status")} AS status,
    make_timestamp({json_field("image", "updated_at", "BIGINT")}) AS updated_at,
    {lead_amount_sql("before")} AS amount_before, {lead_amount_sql("after")} AS amount_after
FROM {LEAD_ENVELOPES} WHERE image IS NOT NULL
"""

LEAD_APPLICATION_CONVERSION = f"""
WITH leads AS (
    SELECT id, {json_field("after", "user_id", "BIGINT")} AS user_id,
        {normalize_text(json_field("after", "bank_name"))} AS bank,
        make_timestamp({json_field("after", "updated_at", "BIGINT")})::DATE AS lead_day
    FROM {LEAD_ENVELOPES} WHERE after IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset, msg_partition) = 1),
applied AS (
    SELECT user_id, {normalize_text("bank_name")} AS bank, created_date
    FROM {snapshot_sql("application_snapshots")}
    JOIN {snapshot_sql("product_snapshots")} USING (product_id))
SELECT bank, count(*) AS leads, count(wait) AS converted, avg(wait) AS avg_days
FROM (
    SELECT id, l.bank, min(created_date - lead_day) AS wait
    FROM leads l LEFT JOIN applied a
        ON a.user_id = l.user_id AND a.bank = l.bank AND created_date - lead_day BETWEEN 0 AND 14
    GROUP BY ALL)
GROUP BY bank
"""

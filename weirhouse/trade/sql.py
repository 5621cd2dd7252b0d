"""DuckDB reference SQL that produces the expected results for the customs query tests."""

from weirhouse.functions.sql import readable, try_parse_date, try_parse_integer

LOAD_DAY = f"CASE WHEN load_date[11] IN ('', ' ', 'T') THEN {try_parse_date('load_date[1:10]')} END"

_VALUE = readable("value", "DECIMAL(18,2)")
_FIRST_OF_MONTH = try_parse_date("(month[4:] || '-' || month[1:2] || '-01')")
_MONTH = f"CASE WHEN month[3] = '/' THEN {_FIRST_OF_MONTH} END"
_TYPED_EXPRESSIONS = {
    "month": _MONTH,
    "value": _VALUE,
    "netto": readable("netto", "DECIMAL(18,3)"),
    "quantity": try_parse_integer("quantity"),
    "region": try_parse_integer("region"),
    "district": try_parse_integer("district"),
    "load_date": LOAD_DAY,
}
_BAD_FIELD_FLAGS = [
    f"({name} IS NOT NULL AND {expr} IS NULL)::INT"
    for name, expr in _TYPED_EXPRESSIONS.items()
]

TRADE_TYPED_SILVER = f"""
SELECT {_MONTH} AS month_start, country, code, {_VALUE} AS value, {_TYPED_EXPRESSIONS["netto"]} AS netto,
    {_TYPED_EXPRESSIONS["quantity"]} AS quantity, {_TYPED_EXPRESSIONS["region"]} AS region,
    {_TYPED_EXPRESSIONS["district"]} AS district, direction_eng AS direction, measure_eng AS measure,
    {LOAD_DAY} AS load_dt, {" + ".join(_BAD_FIELD_FLAGS)} AS bad_fields
FROM customs_records
"""

TRADE_DISTRICT_JOIN = f"""
SELECT month, country, code, value, region, region_id::BIGINT AS region_id, name
FROM customs_records LEFT JOIN (
    VALUES (10000, 'Восточный'), (11000, 'Южный'), (14000, 'Северный'), (26000, 'Западный'),
        (56000, 'Центральный')) districts(region_id, name)
    ON {try_parse_integer("region")} = region_id
"""

TRADE_MONTHLY_BALANCE = f"""
WITH months AS (
    SELECT country, month_start,
        coalesce(sum(amount) FILTER (direction = 'IM'), 0)::DECIMAL(28,2) AS imports,
        coalesce(sum(amount) FILTER (direction = 'EX'), 0)::DECIMAL(28,2) AS exports,
        (exports - imports)::DECIMAL(28,2) AS balance
    FROM (
        SELECT upper(trim(country, ' ')) AS country, upper(trim(direction_eng, ' ')) AS direction,
            {_MONTH} AS month_start, {_VALUE} AS amount
        FROM customs_records)
    WHERE month_start IS NOT NULL AND amount IS NOT NULL AND direction IN ('IM', 'EX')
    GROUP BY country, month_start)
SELECT m.*, earlier.balance AS balance_year_before
FROM months m LEFT JOIN months earlier
    ON m.country IS NOT DISTINCT FROM earlier.country
    AND m.month_start = earlier.month_start + INTERVAL 1 YEAR
"""

TRADE_TOP_COMMODITIES = f"""
SELECT country, direction,
    (row_number() OVER (market ORDER BY total_value DESC, heading))::INTEGER AS position, heading,
    total_value, total_value::DOUBLE / nullif(sum(total_value) OVER market, 0) AS value_share
FROM (
    SELECT upper(trim(country, ' ')) AS country, upper(trim(direction_eng, ' ')) AS direction,
        code[1:4] AS heading, sum({_VALUE})::DECIMAL(28,2) AS total_value
    FROM customs_records GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW market AS (PARTITION BY country, direction)
QUALIFY position <= 5
"""

TRADE_FILTERED_EXTRACTS = f"""
SELECT extract_name, month, count(*) AS total_rows
FROM (
    SELECT 'country_de' AS extract_name, month FROM customs_records
    WHERE country = 'DE' AND value IS NOT NULL
    UNION ALL SELECT 'region_26000', month FROM customs_records
    WHERE {try_parse_integer("region")} = 26000
    UNION ALL SELECT 'without_first_month', month FROM customs_records WHERE month <> '01/2016')
GROUP BY ALL
"""

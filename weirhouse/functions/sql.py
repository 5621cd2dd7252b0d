"""DuckDB SQL fragments shared by the reference queries that each package is tested against."""

from __future__ import annotations


def try_parse_date(text: str) -> str:
    """Build SQL that parses a `YYYY-MM-DD` date, returning null if invalid."""
    format_check = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS DATE) END"


def try_parse_timestamp(text: str) -> str:
    """Build SQL that parses a `YYYY-MM-DD HH:MM:SS` timestamp, returning null if invalid."""
    format_check = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND {text} >= '0001'"
    return (
        f"CASE WHEN {format_check} THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def readable(text: str, decimal_type: str) -> str:
    """Build SQL that parses a plain decimal as `decimal_type`, returning null if invalid."""
    format_check = rf"regexp_full_match({text}, ' *[+-]?\d+(\.\d+)? *')"
    return f"CASE WHEN {format_check} THEN TRY_CAST({text} AS {decimal_type}) END"


def try_parse_integer(text: str) -> str:
    """Build SQL that truncates a plain decimal toward zero, returning null if invalid."""
    return f"TRY_CAST(trunc({readable(text, 'DECIMAL(38,15)')}) AS BIGINT)"


def normalize_text(text: str) -> str:
    """Build SQL that lowercases a string and trims surrounding spaces."""
    return f"lower(trim({text}, ' '))"


def json_field(document: str, path: str, sql_type: str = "VARCHAR") -> str:
    """Build SQL that extracts a JSON field as `sql_type`, returning null if missing or invalid."""
    return f"TRY_CAST(json_extract_string({document}, '$.{path}') AS {sql_type})"


def try_parse_json(text: str, json_type: str) -> str:
    """Build SQL that parses JSON of `json_type` (`OBJECT` or `ARRAY`), returning null otherwise."""
    parsed = f"TRY_CAST({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = '{json_type}' THEN {parsed} END"


def envelopes(topic: str) -> str:
    """Build a subquery for topic messages with `envelope, before, after, image, id, op, ts_ms`."""
    return f"""(
        SELECT *, coalesce(after, before) AS image, {json_field("image", "id", "BIGINT")} AS id
        FROM (
            SELECT *, {try_parse_json("decode(msg_value)", "OBJECT")} AS envelope,
                {try_parse_json("(envelope->'before')", "OBJECT")} AS before,
                {try_parse_json("(envelope->'after')", "OBJECT")} AS after,
                {json_field("envelope", "op")} AS op, {json_field("envelope", "ts_ms", "BIGINT")} AS ts_ms
            FROM topic_messages WHERE topic = '{topic}'))"""


def deduplicated_envelopes(topic: str) -> str:
    """Build the `envelopes` subquery with redelivered messages removed."""
    return f"""(
        SELECT * FROM {envelopes(topic)}
        QUALIFY row_number() OVER (
            PARTITION BY msg_value ORDER BY msg_offset, msg_partition) = 1)"""


def latest_pages_sql(feed: str) -> str:
    """Build a subquery for the latest HTTP 200 response for each page of a feed."""
    return f"""(
        SELECT * FROM api_responses WHERE feed = '{feed}' AND http_status = 200
        QUALIFY response_id = max(response_id) OVER (PARTITION BY account_id, request_day, page))"""


def elements(responses: str, path: str = "$") -> str:
    """Build a subquery that explodes the JSON array at `path` in each response body.

    Each row holds an `element` and its one-based position, `place_in_body`.
    """
    array = try_parse_json(f"json_extract(TRY_CAST(body AS JSON), '{path}')", "ARRAY")
    return f"""(
        SELECT response_id, account_id, request_day, unnest(items) AS element,
            generate_subscripts(items, 1) AS place_in_body
        FROM (SELECT *, json_extract({array}, '$[*]') AS items FROM {responses}))"""

"""DuckDB reference SQL that gives the tests the expected results of the earthquake queries."""

from weirhouse.functions.sql import elements, json_field, normalize_text


def features(responses: str) -> str:
    """Build a subquery that flattens response features and adds `ts`, `place_hash` and `region`."""
    return f"""(
        SELECT *, make_timestamp(time_ms // 1000 * 1000000) AS ts,
            coalesce(
                (SELECT min(r.region) FROM place_regions r WHERE r.place_hash = f.place_hash),
                trim(string_split(place, ',')[2], ' ')) AS region,
            trim(string_split(place, ',')[1], ' ') AS town
        FROM (
            SELECT response_id, account_id, request_day, place_in_body,
                {json_field("element", "id")} AS id,
                {json_field("element", "properties.time", "BIGINT")} AS time_ms,
                {json_field("element", "properties.updated", "BIGINT")} AS updated,
                {json_field("element", "properties.place")} AS place,
                md5({normalize_text("place")}) AS place_hash,
                {json_field("element", "properties.mag", "DOUBLE")} AS magnitude,
                {json_field("element", "properties.felt", "BIGINT")} AS felt,
                {json_field("element", "properties.tsunami", "BIGINT")} AS tsunami,
                {json_field("element", "properties.url")} AS url,
                {json_field("element", "geometry.coordinates[0]", "DOUBLE")} AS longitude,
                {json_field("element", "geometry.coordinates[1]", "DOUBLE")} AS latitude,
                {json_field("element", "geometry.coordinates[2]", "DOUBLE")} AS depth
            FROM {elements(responses, "$.features")}) f)"""


_EVENT_REVISIONS = features(
    "(FROM api_responses WHERE feed = 'quakes' AND http_status = 200)"
)
_NEWEST_FIRST = "updated DESC NULLS LAST, response_id DESC, place_in_body DESC"

EVENTS = f"""(
    FROM {_EVENT_REVISIONS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_NEWEST_FIRST}) = 1)"""

QUAKE_REVISION_MERGE = f"""
SELECT id, epoch_ms(time_ms) AS event_time, epoch_ms(updated) AS updated_at, place, magnitude,
    longitude, latitude, depth, first_magnitude, sightings, revisions
FROM {EVENTS} JOIN (
    SELECT id, last(magnitude ORDER BY {_NEWEST_FIRST}) AS first_magnitude, count(*) AS sightings,
        count(DISTINCT updated) AS revisions
    FROM {_EVENT_REVISIONS} GROUP BY id) USING (id)
"""

QUAKE_REGION_DAILY_STATS = f"""
SELECT region, epoch_ms(time_ms)::DATE AS event_date, count(*) AS events,
    count(*) FILTER (tsunami = 1) AS tsunami_events, coalesce(sum(felt), 0)::BIGINT AS felt_reports,
    avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
    first(id ORDER BY magnitude DESC, id) FILTER (magnitude IS NOT NULL) AS strongest_id
FROM {EVENTS} GROUP BY ALL
"""

QUAKE_UNMAPPED_PLACES = f"""
SELECT *, place_key IN (SELECT {normalize_text("place_pattern")} FROM place_regions) AS pattern_listed
FROM (
    SELECT {normalize_text("place")} AS place_key, place_hash, count(*) AS events,
        max(magnitude) AS max_magnitude
    FROM {EVENTS} WHERE NOT contains(place, ',') AND region IS NULL GROUP BY ALL)
"""

"""Streaming enrichment of earthquake events, including revisions and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirhouse.quakes.events import REVISION_ORDER, enrich, latest_revisions, sightings
from weirhouse.sources.files import stream_files
from weirhouse.sources.tables import SCHEMAS, as_struct
from weirhouse.streaming.rollup import RollupTable
from weirhouse.streaming.start import start_foreach_batch

_SCHEMA = (
    "id string, ts timestamp, place string, region string, magnitude double, tsunami bigint, "
    "load_date date, updated bigint, response_id bigint, position int"
)


def stream_enriched(
    responses_path: str,
    regions: DataFrame,
    table_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert enriched events from each new API response file into a table keyed by id."""
    spark = regions.sparkSession
    responses = stream_files(spark, responses_path, SCHEMAS["api_responses"])
    table = RollupTable(spark, table_path, _SCHEMA, latest_revisions)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(enrich(batch, regions).select(as_struct(_SCHEMA).names), batch_id)

    event_revisions = sightings(responses, "time", "place", "magnitude", "tsunami")
    return start_foreach_batch(
        event_revisions, "quake_enrichment", table_path, upsert_batch, interval
    )


def read_enriched(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the latest revision of every event processed so far, with its region."""
    return (
        RollupTable(spark, table_path, _SCHEMA, latest_revisions)
        .read()
        .drop(*REVISION_ORDER)
    )

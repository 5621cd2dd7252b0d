"""Activity queries that read tables from a data directory and write to scratch storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.activities import records, reports, routes, sport_model, topic
from weirhouse.operators.documents import with_json
from weirhouse.sources.raw import read_documents
from weirhouse.sources.tables import read_table
from weirhouse.sources.topics import FileTopics, open_archived_topics
from weirhouse.storage import create_scratch_folder


def activities_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish activities and return the messages with selected fields parsed from the payload."""
    topics = FileTopics(spark, f"{create_scratch_folder(spark, 'activities')}/topics")
    topic.publish_activities(_read_responses(spark, data_dir), topics)
    messages = topics.read(records.TOPIC).select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )
    schema = records.activity_type(
        "name", "sport_type", "distance", "kudos_count", "map"
    )
    parsed = with_json(messages, "activity", F.col("msg_value"), schema)
    return _unnest_map(parsed.select(*messages.columns, "activity.*"))


def activities_topic_dump(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 7, 17)
) -> DataFrame:
    """Dump the topic to raw files and return the main fields of the dumped activities."""
    raw_root = create_scratch_folder(spark, "activities")
    topic.dump_topic(open_archived_topics(spark, data_dir), run_date, raw_root)
    fields = (
        "id",
        "name",
        "sport_type",
        "start_date_local",
        "distance",
        "kudos_count",
        "map",
    )
    return _unnest_map(
        records.explode_documents(read_documents(spark, raw_root), *fields)
    )


def activities_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity totals by athlete, week and sport."""
    return reports.weekly_totals(_read_responses(spark, data_dir))


def activities_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile activities between the API pages and the topic."""
    messages = open_archived_topics(spark, data_dir).read(records.TOPIC)
    return reports.reconcile_sources(_read_responses(spark, data_dir), messages)


def activities_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are present in the raw activities on each day."""
    return reports.schema_drift(_read_responses(spark, data_dir))


def activity_route_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count route points and activities per grid cell."""
    return routes.route_heatmap(_read_responses(spark, data_dir))


def activity_type_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 7, 7)
) -> DataFrame:
    """Return each activity with its reported and predicted sport type."""
    return sport_model.predict_sports(_read_responses(spark, data_dir), test_from)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _unnest_map(activities: DataFrame) -> DataFrame:
    return activities.select("*", "map.summary_polyline").drop("map")

"""Activity aggregates and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.activities.records import (
    latest_from_pages,
    latest_from_topic,
    explode_latest_pages,
)
from weirhouse.functions.parsing import parse_local_time
from weirhouse.functions.times import date_literal
from weirhouse.plans.days import collect_distinct_days
from weirhouse.storage import materialize

_COMPARED_FIELDS = (
    "name",
    "sport_type",
    "start_date_local",
    "moving_time",
    "kudos_count",
)
_TOTAL_ALIASES = {
    "moving_time": "moving_seconds",
    "distance": "distance_meters",
    "total_elevation_gain": "elevation_gain_meters",
}


def weekly_totals(responses: DataFrame) -> DataFrame:
    """Aggregate count, time, distance, elevation gain and speed by athlete, local week and sport."""
    start_date = parse_local_time(F.col("start_date_local")).cast("date")
    return (
        latest_from_pages(responses, "sport_type", "start_date_local", *_TOTAL_ALIASES)
        .groupBy(
            "account_id",
            F.trunc(start_date, "week").alias("week_start"),
            F.col("sport_type").alias("activity_type"),
        )
        .agg(
            F.count("*").alias("activities"),
            *(
                F.zeroifnull(F.sum(field)).alias(alias)
                for field, alias in _TOTAL_ALIASES.items()
            ),
        )
        .withColumn("speed_mps", F.try_divide("distance_meters", "moving_seconds"))
    )


def reconcile_sources(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Report whether each activity exists and matches in both the API pages and the topic.

    Compares the latest record from each source on name, sport, local start, moving time and kudos.
    """
    values = F.struct(*_COMPARED_FIELDS)
    pages = latest_from_pages(responses, *_COMPARED_FIELDS).select(
        "id", values.alias("pages")
    )
    topic = latest_from_topic(messages, *_COMPARED_FIELDS).select(
        "id", values.alias("topic")
    )
    match_status = (
        F.when(F.col("topic").isNull(), "pages_only")
        .when(F.col("pages").isNull(), "topic_only")
        .when(F.col("pages") == F.col("topic"), "same")
        .otherwise("different")
    )
    return pages.join(topic, "id", "full").select(
        F.col("id").alias("activity_id"),
        match_status.alias("verdict"),
        F.col("pages.kudos_count").alias("pages_kudos"),
        F.col("topic.kudos_count").alias("topic_kudos"),
    )


def schema_drift(responses: DataFrame) -> DataFrame:
    """Report daily presence and null counts for every top-level field seen on any day.

    Fields are discovered from the raw JSON, since a fixed schema would hide new ones.
    """
    fields = (
        explode_latest_pages(responses, "map<string,string>")
        .filter(F.col("element").isNotNull())
        .select(
            "request_day",
            F.posexplode_outer("element").alias("pos", "field_name", "value"),
        )
    )
    counts = materialize(
        fields.groupBy("request_day", "field_name").agg(
            # Count each record once: `pos` is 0 for its first field, or null if it has no fields.
            F.count_if(F.zeroifnull("pos") == 0).alias("opened"),
            F.count("*").alias("with_field"),
            F.count_if(F.col("value").isNull()).alias("with_null"),
        )
    )
    days = F.array(
        *map(date_literal, collect_distinct_days(counts, "request_day"))
    ).cast("array<date>")
    return (
        counts.filter(F.col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(F.min("request_day").alias("first_seen"))
        .withColumn("request_day", F.explode(days))
        .join(
            counts.groupBy("request_day").agg(F.sum("opened").alias("records")),
            "request_day",
        )
        .join(counts, ["request_day", "field_name"], "left")
        .select(
            "request_day",
            "field_name",
            "records",
            "with_field",
            "with_null",
            "first_seen",
        )
        .fillna(0, ["with_field", "with_null"])
    )

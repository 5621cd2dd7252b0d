"""Gap detection and schema inference for data from API feeds and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.operators.documents import is_json_container, with_json
from weirhouse.sources.responses import FEED_TIMEZONES

# Maps inferred types to DDL types that Spark's JSON readers accept. A field that is always null is
# read as a string.
_DDL_TYPE_REPLACEMENTS = {
    r"OBJECT<": "STRUCT<",
    r"DECIMAL\(\d+,\d+\)": "DOUBLE",
    r"VOID\b": "STRING",
}


def find_fetch_gaps(responses: DataFrame) -> DataFrame:
    """Return the missing date ranges to backfill for each feed and account.

    A day counts as fetched if the latest successful response for its first page is well-formed.
    Unrequested days between an account's first and last request also count as gaps.
    """
    account_keys = ["feed", "account_id"]
    day = F.col("request_day")
    ok_response_id = F.when(F.col("http_status") == 200, F.col("response_id"))
    daily_status = (
        responses.filter(F.col("feed").isin(*FEED_TIMEZONES) & (F.col("page") == 1))
        .groupBy(*account_keys, "request_day")
        .agg(
            F.count("*").alias("attempts"),
            F.when(
                F.max_by(is_json_container(F.col("body")), ok_response_id), day
            ).alias("good_day"),
        )
    )
    # Each group spans the days after one fetched day up to the next. The window has one row per day.
    preceding_days = (
        Window.partitionBy(account_keys)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_start = F.coalesce(F.date_add("last_good_day", 1), F.min(day))
    gap_end = F.coalesce(F.date_sub(F.max("good_day"), 1), F.max(day))
    failed_attempts = F.when(F.col("good_day").isNull(), F.col("attempts")).otherwise(0)
    return (
        daily_status.withColumn("last_good_day", F.max("good_day").over(preceding_days))
        .groupBy(*account_keys, "last_good_day")
        .agg(
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (F.datediff(gap_end, gap_start) + 1).alias("gap_days"),
            F.sum(failed_attempts).alias("attempts"),
        )
        .filter(F.col("gap_days") > 0)
        .drop("last_good_day")
    )


def infer_schemas(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Infer one nested schema per feed and topic, merged across all its well-formed payloads.

    Returns `source_kind, source_name, payloads, malformed, schema_ddl`. The DDL can be passed
    directly to `from_json`; a field with conflicting types becomes `VARIANT`.
    """
    bodies = responses.filter(F.col("http_status") == 200).select(
        F.lit("feed"), "feed", "body"
    )
    values = messages.select(F.lit("topic"), "topic", F.col("msg_value").cast("string"))
    payloads = bodies.toDF("source_kind", "source_name", "text").union(values)
    schema = F.schema_of_variant_agg("document")
    for type_pattern, ddl_type in _DDL_TYPE_REPLACEMENTS.items():
        schema = F.regexp_replace(schema, f"(?<=^|: |ARRAY<){type_pattern}", ddl_type)
    return (
        with_json(payloads, "document", F.col("text"), "variant")
        .groupBy("source_kind", "source_name")
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(F.col("document").isNull()).alias("malformed"),
            schema.alias("schema_ddl"),
        )
    )

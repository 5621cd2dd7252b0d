"""Deduplicate polled weather readings and build a gap-filled hourly time series per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.parsing import parse_minute_timestamp
from weirhouse.functions.times import hour_start, seconds_between
from weirhouse.operators.documents import with_json
from weirhouse.operators.ranking import latest_per_key
from weirhouse.operators.scans import next_row, with_scans
from weirhouse.operators.skew import repeat_rows
from weirhouse.sources.responses import filter_successful_responses
from weirhouse.storage import materialize

FEED = "weather"

_POLL_SCHEMA = (
    "struct<current_weather:struct<time:string,temperature:double,windspeed:double>>"
)


def readings(responses_df: DataFrame) -> DataFrame:
    """Return the most recently polled reading for each station and timestamp.

    Readings that lack a valid UTC timestamp or a temperature are dropped before deduplication.
    """
    parsed_df = with_json(
        filter_successful_responses(responses_df, FEED),
        "poll",
        F.col("body"),
        _POLL_SCHEMA,
    )
    valid_df = (
        parsed_df.select("account_id", "response_id", "poll.current_weather.*")
        .withColumn("time", parse_minute_timestamp(F.col("time")))
        .dropna(subset=["time", "temperature"])
    )
    return latest_per_key(valid_df, ["account_id", "time"], ["response_id"])


def hourly_series(responses_df: DataFrame) -> DataFrame:
    """Resample each station's readings to hourly mean temperature and maximum wind speed.

    The series covers every hour from the station's first reading to its last. Missing hours get a
    null wind speed and a temperature linearly interpolated between the nearest observed hours.
    """
    hourly_df = materialize(
        readings(responses_df)
        .groupBy("account_id", hour_start(F.col("time")).alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature").alias("mean"),
            F.max("windspeed").alias("wind"),
        )
    )
    interval_hours = F.coalesce(
        seconds_between(F.col("hour"), F.col("next.hour")) / 3_600, F.lit(1)
    )
    slope = (F.col("next.mean") - F.col("mean")) / interval_hours
    hour_offset = F.col("step")
    intervals_df = with_scans(
        hourly_df,
        ["account_id"],
        ["hour"],
        F.year("hour"),
        next=next_row("hour", "mean"),
    ).withColumns({"length": interval_hours, "slope": slope})
    return repeat_rows(intervals_df, "length", number="step").select(
        "account_id",
        F.timestamp_add("HOUR", hour_offset, "hour").alias("hour_start"),
        F.when(hour_offset == 0, F.col("readings")).otherwise(0).alias("readings"),
        (
            F.col("mean")
            + F.when(hour_offset > 0, hour_offset * F.col("slope")).otherwise(0)
        ).alias("temperature"),
        F.when(hour_offset == 0, F.col("wind")).alias("max_windspeed"),
    )

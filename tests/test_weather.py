import json
from datetime import datetime

from pyspark.sql import functions as F

from tests.samples import make_responses
from weirhouse.weather.series import FEED, hourly_series


def collect_hourly_series(spark, *readings):
    fields = "time", "temperature", "windspeed"
    bodies = [
        json.dumps({"current_weather": dict(zip(fields, reading))})
        for reading in readings
    ]
    responses_df = make_responses(spark, FEED, bodies).withColumn(
        "account_id", F.lit(1)
    )
    return sorted(hourly_series(responses_df).drop("account_id").collect())


def test_interpolates_missing_hours_and_ignores_invalid_readings(spark):
    series = collect_hourly_series(
        spark,
        ("2024-03-10T01:15", 99, 99),
        ("2024-03-10T01:15", 9, 3),
        ("2024-03-10T01:45", 11, "calm"),
        ("2024-03-10T01:45", "50", 50),
        ("2024-03-10 02:00", 50, 50),
        ("2024-02-30T02:00", 50, 50),
        ("2024-03-10T04:59", 4, None),
    )
    assert series == [
        (datetime(2024, 3, 10, 1), 2, 10, 3),
        (datetime(2024, 3, 10, 2), 0, 8, None),
        (datetime(2024, 3, 10, 3), 0, 6, None),
        (datetime(2024, 3, 10, 4), 1, 4, None),
    ]


def test_interpolates_gaps_across_year_boundaries(spark):
    series = collect_hourly_series(
        spark, ("2022-12-31T23:00", 0), ("2024-01-01T00:00", 8_761)
    )
    assert [row.temperature for row in series] == list(range(8_762))

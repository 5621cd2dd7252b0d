"""Decode activity routes and aggregate them into a heatmap.

A route is an encoded polyline. Each character's ASCII code minus 63 holds a five-bit chunk, least
significant first, plus a continuation bit (32). Values alternate latitude and longitude deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.activities.records import latest_from_pages
from weirhouse.functions.parsing import is_full_match

UNITS_PER_DEGREE = 100_000

# Any valid coordinate delta fits in six characters, so further chunks must be zero padding.
_MAX_DIGITS = 6
_NUMBER_PATTERN = r"(?:[_-~]{0,5}[?-^]|[_-~]{6}_*+\?)"
_COORDINATE_PAIR_PATTERN = f"({_NUMBER_PATTERN})({_NUMBER_PATTERN})"


def decode_route_points(routes: DataFrame) -> DataFrame:
    """Decode one `route` per `id` into `id, position, lat, lon`, in units of 0.00001 degrees.

    A route is dropped entirely if it is null, contains invalid characters, ends with an incomplete
    coordinate pair or has out-of-range coordinates.
    """
    deltas = F.arrays_zip(
        *(
            F.regexp_extract_all("route", F.lit(_COORDINATE_PAIR_PATTERN), n).alias(
                f"step_{n}"
            )
            for n in (1, 2)
        )
    )
    route_window = Window.partitionBy("id")
    running_window = route_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    in_bounds = (F.abs("lat") <= 90 * UNITS_PER_DEGREE) & (
        F.abs("lon") <= 180 * UNITS_PER_DEGREE
    )
    return (
        routes.filter(
            is_full_match(F.col("route"), f"(?:{_COORDINATE_PAIR_PATTERN})*+")
        )
        .select("id", F.posexplode(deltas).alias("position", "pair"))
        .select(
            "id",
            "position",
            F.sum(_decode_signed_number(F.col("pair.step_1")))
            .over(running_window)
            .alias("lat"),
            F.sum(_decode_signed_number(F.col("pair.step_2")))
            .over(running_window)
            .alias("lon"),
        )
        .withColumn("is_real", F.every(in_bounds).over(route_window))
        .filter("is_real")
        .drop("is_real")
    )


def route_heatmap(responses: DataFrame, cell_units: int = 100) -> DataFrame:
    """Count route points and activities per grid cell (0.001 degrees wide by default).

    Uses each activity's latest fetched version. A route counts only in cells containing its points.
    """
    routes = latest_from_pages(responses, "map").selectExpr(
        "id", "map.summary_polyline AS route"
    )
    cell_columns = (
        F.floor(F.col(axis) / cell_units).cast("int").alias(f"{axis}_cell")
        for axis in ("lat", "lon")
    )
    return (
        decode_route_points(routes)
        .groupBy("id", *cell_columns)
        .count()
        .groupBy("lat_cell", "lon_cell")
        .agg(F.sum("count").alias("points"), F.count("*").alias("activities"))
    )


def _decode_signed_number(encoded: Column) -> Column:
    """Decode a zigzag-encoded polyline value, whose least significant bit is the sign."""
    padded = F.rpad(encoded, _MAX_DIGITS, "?")
    bits = sum(
        (F.ascii(padded.substr(n + 1, 1)) - 63) % 32 * 32**n for n in range(_MAX_DIGITS)
    )
    return F.shiftright(bits, 1).bitwiseXOR(-(bits % 2))

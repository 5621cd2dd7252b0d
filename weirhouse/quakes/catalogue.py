"""The catalogue of each event's latest revision, and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import MILLIS, epoch_to_wall_clock
from weirhouse.operators.components import connected_components, with_component
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.proximity import build_proximity_edges
from weirhouse.operators.ranking import latest_per_key
from weirhouse.quakes.events import REVISION_ORDER, enrich, latest_revisions, sightings
from weirhouse.sinks.files import overwrite_table
from weirhouse.storage import materialize


def rebuild_catalogue(responses: DataFrame, catalogue_path: str) -> DataFrame:
    """Overwrite the catalogue with each event's latest revision and observation counts."""
    detail_columns = ("place", "magnitude", "longitude", "latitude", "depth")
    aggregations = {
        "first_magnitude": F.min_by("magnitude", F.struct(*REVISION_ORDER)),
        "sightings": F.count("*"),
        "revisions": F.count_distinct("updated"),
    }
    latest = latest_per_key(
        sightings(responses, "time", *detail_columns),
        ["id"],
        REVISION_ORDER,
        **aggregations,
    )
    catalogue = latest.select(
        "id",
        epoch_to_wall_clock(F.col("time"), MILLIS).alias("event_time"),
        epoch_to_wall_clock(F.col("updated"), MILLIS).alias("updated_at"),
        *detail_columns,
        *aggregations,
    )
    return overwrite_table(catalogue, catalogue_path)


def compute_daily_stats(responses: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate counts, magnitudes, felt reports and the strongest event by region and UTC date."""
    events = latest_revisions(
        sightings(responses, "time", "place", "magnitude", "felt", "tsunami")
    )
    event_date = (
        epoch_to_wall_clock(F.col("time"), MILLIS).cast("date").alias("event_date")
    )
    return (
        enrich(events, regions)
        .groupBy("region", event_date)
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("tsunami") == 1).alias("tsunami_events"),
            F.zeroifnull(F.sum("felt")).alias("felt_reports"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.when(F.count("magnitude") > 0, _strongest_id()).alias("strongest_id"),
        )
    )


def find_sequences(
    responses: DataFrame, max_km: float = 10, max_minutes: int = 60
) -> DataFrame:
    """Cluster events linked within `max_km` and `max_minutes`, and identify each main shock."""
    required_columns = ["time", "longitude", "latitude"]
    events = latest_revisions(
        sightings(responses, "magnitude", *required_columns)
    ).drop(*REVISION_ORDER)
    events = materialize(events.dropna(subset=required_columns))
    edges = build_proximity_edges(events, max_km, max_minutes * 60 * MILLIS)
    clustered = with_component(events, "id", connected_components(edges))
    sequences = clustered.groupBy("component").agg(
        F.min("id").alias("sequence_id"),
        F.count("*").alias("sequence_events"),
        _strongest_id().alias("main_shock_id"),
    )
    joined = lookup_join(
        clustered.select("id", "component"), sequences, ["component"], "inner"
    )
    return joined.drop("component")


def _strongest_id() -> Column:
    """Aggregate to the id with the highest magnitude (nulls last), breaking ties by lowest id."""
    magnitude = F.col("magnitude")
    return F.min_by("id", F.struct(magnitude.isNull(), -magnitude, "id"))

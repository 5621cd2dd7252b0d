"""Build spatiotemporal proximity edges between events without an all-pairs comparison.

Events are mapped to 3D Cartesian coordinates plus time, so the poles and the antimeridian need no
special handling. Grid cells are small enough that all events in a cell are within the threshold,
and one matching pair is enough to connect two neighbouring cells. Bounding boxes and one
representative event per cell (`witness`) resolve most cell pairs. The rest are compared exactly if
they hold few events, or bisected along every axis otherwise, which avoids a quadratic self-join
on dense clusters.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.storage import materialize

EARTH_RADIUS_KM = 6_371.0

_AXES = ("x", "y", "z", "t")
# Per axis, in cells: the maximum distance between matching events, and the join block size.
_SEARCH_RADIUS_CELLS = (2, 2, 2, 1)
_CELLS_PER_BLOCK = (8, 8, 8, 8)
_FINEST_LEVEL = 32


@dataclass(frozen=True)
class _ProximityThreshold:
    chord_km: float
    millis: int

    def cell(self, level: int) -> Column:
        """Return a point's grid cell after `level` bisections.

        The cell diagonal is within the threshold even at level 0.
        """
        side = self.chord_km / math.sqrt(3) * (1 - 1e-9)
        sides = (side, side, side, self.millis)
        return F.struct(
            *(F.floor(F.col(a) / s * 2**level).alias(a) for a, s in zip(_AXES, sides))
        )

    def points_close(self, left: str, right: str) -> Column:
        return self._covers(*(F.col(left)[axis] - F.col(right)[axis] for axis in _AXES))

    def boxes_close(self, left: str, right: str) -> Column:
        a, b = F.col(left), F.col(right)
        return self._covers(
            *(
                F.greatest(
                    a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], F.lit(0.0)
                )
                for axis in _AXES
            )
        )

    def _covers(self, x: Column, y: Column, z: Column, t: Column) -> Column:
        return (x * x + y * y + z * z <= self.chord_km**2) & (F.abs(t) <= self.millis)


def build_proximity_edges(
    events: DataFrame, max_km: float, max_millis: int, max_exact_pairs: int = 1_024
) -> DataFrame:
    """Return `source, target` edges with the same connectivity as the full proximity graph.

    `events` needs a unique `id`, `time` in epoch milliseconds, `longitude` and `latitude`, and is
    read several times. Two events are adjacent if their great-circle distance is at most `max_km`
    and their times differ by at most `max_millis`.
    """
    threshold = _ProximityThreshold(
        2 * EARTH_RADIUS_KM * math.sin(max_km / (2 * EARTH_RADIUS_KM)), max_millis
    )
    points = _to_points(events).withColumn("cell", threshold.cell(0))
    boxes = materialize(_compute_bounding_boxes(points))
    edge_dfs = [_build_intra_cell_edges(points, boxes)]
    pairs = _pair_neighbouring_boxes(boxes)
    for level in range(_FINEST_LEVEL + 1):
        pairs = materialize(pairs.filter(threshold.boxes_close("a", "b")))
        representatives_close = threshold.points_close("a.witness", "b.witness")
        resolved = pairs.filter(representatives_close).select("source", "target")
        unresolved = pairs.join(resolved, ["source", "target"], "left_anti")
        is_sparse = (F.col("a.size") <= max_exact_pairs / F.col("b.size")) | F.lit(
            level == _FINEST_LEVEL
        )
        has_sparse, has_dense = unresolved.agg(
            F.max(is_sparse), F.max(~is_sparse)
        ).first()
        edge_dfs.append(resolved)
        if has_sparse:
            edge_dfs.append(
                _compare_points(unresolved.filter(is_sparse), points, threshold)
            )
        if not has_dense:
            break
        points, pairs = _subdivide_cells(
            unresolved.filter(~is_sparse), points, threshold.cell(level + 1)
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _to_points(events: DataFrame) -> DataFrame:
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    points = events.select(
        "id",
        (EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
        F.col("time").cast("double").alias("t"),
    )
    return points.dropna()


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    """Return one `box` per cell with its point count, bounds and a representative point."""
    box = F.struct(
        "cell",
        F.count("*").alias("size"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(F.struct("id", *_AXES)).alias("witness"),
    )
    return points.groupBy(*keys, "cell").agg(box.alias("box")).drop("cell")


def _build_intra_cell_edges(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Connect events that share a cell to the cell's representative."""
    representatives = boxes.filter(F.col("box.size") > 1).select(
        "box.cell", "box.witness.id"
    )
    joined = points.join(representatives.toDF("cell", "target"), "cell")
    return joined.select(F.col("id").alias("source"), "target")


def _pair_neighbouring_boxes(boxes: DataFrame) -> DataFrame:
    """Return candidate box pairs `a, b`, with their representatives' IDs as `source, target`.

    The join key is a block that spans a fixed number of cells, regardless of event density.
    """
    left = boxes.toDF("a")
    right = boxes.toDF("b")
    for axis, radius, size in zip(_AXES, _SEARCH_RADIUS_CELLS, _CELLS_PER_BLOCK):
        index = F.col("b.cell")[axis]
        blocks = F.sequence(
            F.floor((index - radius) / size), F.floor((index + radius) / size)
        )
        left = left.withColumn(axis, F.floor(F.col("a.cell")[axis] / size))
        right = right.withColumn(axis, F.explode(blocks))
    return (
        left.join(right, list(_AXES))
        .filter(F.col("a.cell") < F.col("b.cell"))
        .select(
            F.col("a.witness.id").alias("source"),
            F.col("b.witness.id").alias("target"),
            "a",
            "b",
        )
    )


def _compare_points(
    pairs: DataFrame, points: DataFrame, threshold: _ProximityThreshold
) -> DataFrame:
    members = points.select("cell", F.struct(*_AXES))
    return (
        _expand_pairs(pairs, members)
        .filter(threshold.points_close("a", "b"))
        .select("source", "target")
    )


def _subdivide_cells(
    pairs: DataFrame, points: DataFrame, subcell: Column
) -> tuple[DataFrame, DataFrame]:
    """Reassign the points of paired boxes to subcells, and pair the subcells' bounding boxes."""
    parent_cells = pairs.select(F.explode(F.array("a.cell", "b.cell")).alias("cell"))
    points = materialize(
        points.join(parent_cells, "cell", "left_semi").withColumns(
            {"parent": F.col("cell"), "cell": subcell}
        )
    )
    return points, _expand_pairs(pairs, _compute_bounding_boxes(points, "parent"))


def _expand_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each box pair into the cross product of its members, given as `cell, member` rows."""
    cells = pairs.select("source", "target", "a.cell", "b.cell")
    return (
        cells.toDF("source", "target", "a_cell", "b_cell")
        .join(members.toDF("a_cell", "a"), "a_cell")
        .join(members.toDF("b_cell", "b"), "b_cell")
        .select("source", "target", "a", "b")
    )

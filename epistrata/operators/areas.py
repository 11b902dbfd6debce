"""Spatial clustering of locations into connected areas.

Points are indexed in an Earth-centred grid of cubes, which has no discontinuity at the poles or the antimeridian.
A cube's diagonal equals the distance threshold, so its points share a cluster without being compared, and the graph
has one node per non-empty cube regardless of point density.

Two cubes share an edge if a point in one is within the threshold of a point in the other. Bounding boxes and a small
sample of points resolve almost all pairs. The remaining pairs are recursively subdivided into octants until the
result is exact.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epistrata.operators.components import connected_components
from epistrata.operators.keys import broadcast_if_small, latest, salt
from epistrata.operators.shaping import union_by_name
from epistrata.sources.scratch import materialize, materialized
from epistrata.tables import COORDINATES, LOCATION

EARTH_RADIUS_KM = 6371.0
# Maximum number of points sampled per cube for pairwise comparison.
MAX_SAMPLE_POINTS = 16

_AXES = ("x", "y", "z")
_NANOMETRES_PER_KM = 1e12


@dataclass(frozen=True)
class _Grid:
    """Integer coordinate grid with roughly nanometre resolution and a cube side of ``2**bits`` units."""

    side_km: float
    bits: int

    @classmethod
    def for_distance(cls, distance_km: float) -> "_Grid":
        side_km = (
            2
            * EARTH_RADIUS_KM
            * math.sin(distance_km / EARTH_RADIUS_KM / 2)
            / math.sqrt(3)
        )
        return cls(side_km, int(math.log2(side_km * _NANOMETRES_PER_KM)))

    def position(self, lat: Column, long: Column) -> Column:
        lat, long = F.radians(lat), F.radians(long)
        unit_vector = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
        radius = EARTH_RADIUS_KM / self.side_km * 2**self.bits
        return _xyz_struct(F.floor(coord * radius) for coord in unit_vector)

    def within_reach(self, offsets: list[Column]) -> Column:
        squares = [offset.cast("double") * offset for offset in offsets]
        return squares[0] + squares[1] + squares[2] <= 3.0 * 4**self.bits


def get_latest_coordinates(reports: DataFrame) -> DataFrame:
    """Return each location's latest report with valid coordinates, excluding the (0, 0) placeholder."""
    valid_reports = reports.filter(
        "lat between -90 and 90 and long_ between -180 and 180 and (lat != 0 or long_ != 0)"
    )
    return latest(valid_reports, LOCATION, "report_date").select(
        *LOCATION, "id", "confirmed", *COORDINATES
    )


@materialized
def connected_areas(points: DataFrame, distance_km: float = 25.0) -> DataFrame:
    """Return the single-linkage cluster id and cluster totals for each point from ``get_latest_coordinates``."""
    if not 0.001 <= distance_km <= math.pi * EARTH_RADIUS_KM:
        raise ValueError(
            "distance_km must lie between one metre and half the Earth's circumference"
        )
    grid = _Grid.for_distance(distance_km)
    indexed = points.withColumn("position", grid.position(F.col("lat"), F.col("long_")))
    indexed = materialize(
        indexed.withColumns(
            {"cube": _coarsen("position", grid.bits), "salt": salt("id")}
        ),
        "points",
    )
    cubes = materialize(_aggregate_cubes(indexed), "cubes")

    components = connected_components(_find_cube_edges(indexed, cubes, grid))
    labelled = cubes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    labelled = materialize(
        labelled.select("cube", "component", "node", "size", "confirmed"), "areas"
    )
    totals = labelled.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.sum("size").alias("cluster_size"),
        F.sum("confirmed").alias("cluster_confirmed"),
    )
    # Salt the join back to the points to avoid skew from dense cubes.
    totals_by_cube = labelled.select("cube", "component").join(totals, "component")
    salted_totals = (
        indexed.select("cube", "salt").distinct().join(totals_by_cube, "cube")
    )
    return indexed.join(salted_totals, ["cube", "salt"]).select(
        *LOCATION, *totals.columns[1:]
    )


def _find_cube_edges(points: DataFrame, cubes: DataFrame, grid: _Grid) -> DataFrame:
    """Return the edges (a, b) between cubes that have a pair of points within the distance threshold."""
    edge_dfs = []
    pairs = _find_candidate_pairs(cubes)
    bits = grid.bits
    # Guaranteed to terminate by side length 1, where each cube contains a single position.
    while True:
        classified = materialize(_classify_pairs(pairs, grid), "pairs")
        edge_dfs.append(classified.filter("linked").select("a", "b"))
        unresolved = classified.filter("not linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return union_by_name(edge_dfs)
        bits -= 1
        pairs = _subdivide_pairs(unresolved, points, bits)


def _aggregate_cubes(points: DataFrame) -> DataFrame:
    """Compute each cube's ``node`` (minimum id), totals, bounding box and a sample of distinct points."""
    by_position = points.groupBy("cube", "position").agg(
        F.min("id").alias("node"),
        F.count("*").alias("size"),
        F.sum("confirmed").alias("confirmed"),
    )
    cube_stats = by_position.groupBy("cube").agg(
        F.min("node").alias("node"),
        F.sum("size").alias("size"),
        F.sum("confirmed").alias("confirmed"),
        (F.count("*") <= MAX_SAMPLE_POINTS).alias("complete"),
        _xyz_struct(F.min(f"position.{axis}") for axis in _AXES).alias("low"),
        _xyz_struct(F.max(f"position.{axis}") for axis in _AXES).alias("high"),
    )
    # Spark applies this limit in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("cube").orderBy(F.xxhash64("position"), "node")
    )
    samples = by_position.withColumn("rank", rank).filter(
        F.col("rank") <= MAX_SAMPLE_POINTS
    )
    return cube_stats.join(
        samples.groupBy("cube").agg(F.collect_list("position").alias("members")), "cube"
    )


def _find_candidate_pairs(cubes: DataFrame) -> DataFrame:
    """Return candidate pairs (p, q) covering all cubes at most two grid steps apart on each axis.

    Cubes further apart cannot contain neighbours. The join key is a 4 x 4 x 4 block of cubes, and each cube's
    neighbourhood overlaps eight blocks.
    """
    blocks = [
        _xyz_struct(
            F.expr(f"shiftright(p.cube.{axis} + {step}, 2)")
            for axis, step in zip(_AXES, steps, strict=True)
        )
        for steps in product((-2, 2), repeat=3)
    ]
    left = cubes.select(F.struct("*").alias("p")).withColumn(
        "block", F.explode(F.array(*blocks))
    )
    right = cubes.select(F.struct("*").alias("q"), _coarsen("cube", 2).alias("block"))
    pairs = left.join(right, "block").filter("p.node < q.node")
    return pairs.select(
        F.col("p.node").alias("a"), F.col("q.node").alias("b"), "p", "q"
    )


def _classify_pairs(pairs: DataFrame, grid: _Grid) -> DataFrame:
    """Flag confirmed pairs as ``linked``, keep unresolved pairs and drop those that cannot be linked."""
    gaps = [
        F.expr(
            f"greatest(p.low.{axis} - q.high.{axis}, q.low.{axis} - p.high.{axis}, 0)"
        )
        for axis in _AXES
    ]

    def has_neighbour(point: Column) -> Column:
        return F.exists(
            "q.members",
            lambda other: grid.within_reach(
                [point[axis] - other[axis] for axis in _AXES]
            ),
        )

    return (
        pairs.filter(grid.within_reach(gaps))
        .withColumn("linked", F.exists("p.members", has_neighbour))
        .filter("linked or not (p.complete and q.complete)")
        .select(
            "a",
            "b",
            "linked",
            F.col("p.cube").alias("p_cube"),
            F.col("q.cube").alias("q_cube"),
        )
    )


def _subdivide_pairs(unresolved: DataFrame, points: DataFrame, bits: int) -> DataFrame:
    """Expand each unresolved cube pair into pairs of non-empty octants with side length ``2**bits``."""
    parents = broadcast_if_small(
        unresolved.select(
            F.explode(F.array("p_cube", "q_cube")).alias("whole")
        ).distinct()
    )
    parent_points = points.withColumn("whole", _coarsen("position", bits + 1)).join(
        parents, "whole", "left_semi"
    )
    octants = _aggregate_cubes(
        parent_points.withColumn("cube", _coarsen("position", bits))
    )
    octants = octants.select(_coarsen("cube", 1), F.struct("*"))
    return unresolved.join(octants.toDF("p_cube", "p"), "p_cube").join(
        octants.toDF("q_cube", "q"), "q_cube"
    )


def _coarsen(vector_column: str, bits: int) -> Column:
    return _xyz_struct(F.shiftright(f"{vector_column}.{axis}", bits) for axis in _AXES)


def _xyz_struct(coords: Iterable[Column]) -> Column:
    return F.struct(
        *(coord.alias(axis) for axis, coord in zip(_AXES, coords, strict=True))
    )

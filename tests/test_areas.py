"""Tests for connected areas against a brute-force pairwise implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest

from epistrata.operators.areas import connected_areas, get_latest_coordinates
from epistrata.operators.components import connected_components
from epistrata.plans import analysis
from epistrata.plans.common_sql import DEDUPLICATED_CTES, SERIES_WINDOW
from epistrata.tables import CONFORMED
from tests.support import case_row, create_df, collect_sorted_rows, run_sql

DEGREES_PER_KM = 180 / (np.pi * 6371)


def compute_areas_brute_force(points):
    lat, long = (
        np.radians([float(point[name]) for point in points])
        for name in ("lat", "long_")
    )
    haversine = np.sin(np.subtract.outer(lat, lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat))
        * np.sin(np.subtract.outer(long, long) / 2) ** 2
    )
    adjacency = 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1))) <= 25
    unvisited, rows = set(range(len(points))), set()
    while unvisited:
        area = [unvisited.pop()]
        for member in area:
            neighbors = unvisited.intersection(np.flatnonzero(adjacency[member]))
            unvisited -= neighbors
            area.extend(neighbors)
        members = [points[index] for index in area]
        area_stats = (
            min(point["id"] for point in members),
            len(members),
            sum(point["confirmed"] for point in members),
        )
        rows |= {
            (point["country_region"], point["province_state"], *area_stats)
            for point in members
        }
    return rows


def scattered(chance):
    yield from ((chance.uniform(50, 54), chance.uniform(10, 16)) for _ in range(350))
    yield from (
        (chance.uniform(-1, 1), chance.choice([-1, 1]) * chance.uniform(179.5, 180))
        for _ in range(60)
    )
    yield from (
        (chance.uniform(89.3, 90), chance.uniform(-180, 180)) for _ in range(40)
    )
    yield from [(-90, -170), (-90, 10), (30, 180), (30, -180)]


def long_chain(chance):
    yield from ((-60 + step * 24.9 * DEGREES_PER_KM, 20) for step in range(400))
    yield from ((-60 + step * 25.1 * DEGREES_PER_KM, 40) for step in range(20))


def crowds_at_the_limit(chance):
    """Yield points in pairs of dense clusters just over 25 km apart, with a single point connecting one pair."""
    for long in (20, 40):
        for lat in (30, 30 + 25.02 * DEGREES_PER_KM):
            yield from ((lat, long + chance.uniform(0, 0.05)) for _ in range(300))
    yield 30 + 0.021 * DEGREES_PER_KM, 40.025
    yield from [(10, 10)] * 600


@pytest.mark.parametrize("layout", [scattered, long_chain, crowds_at_the_limit])
def test_connected_areas_match_brute_force(spark, layout):
    rng = random.Random(5)
    points = [
        case_row(rng.getrandbits(40), 0, index, province=str(index), point=point)
        for index, point in enumerate(layout(rng))
    ]
    actual = collect_sorted_rows(
        connected_areas(get_latest_coordinates(create_df(spark, CONFORMED, points)))
    )
    assert len(actual) == len(points)
    assert set(actual) == compute_areas_brute_force(points)


def test_conformed_table_areas_match_brute_force(spark, data_dir):
    points_sql = f"""
        WITH {DEDUPLICATED_CTES} SELECT * FROM counted WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND abs(lat) + abs(long_) > 0
        QUALIFY row_number() OVER ({SERIES_WINDOW} DESC) = 1"""
    expected = compute_areas_brute_force(run_sql(points_sql, data_dir).to_pylist())
    actual = collect_sorted_rows(analysis.nearby_location_clusters(spark, data_dir))
    assert len(actual) == len(expected) and set(actual) == expected


def test_components_ignore_edge_direction_duplicates_and_self_loops(spark):
    edges = spark.createDataFrame(
        pa.table({"a": [1, 2, 3, 7, 9, 1], "b": [2, 1, 2, 8, 9, 2]})
    )
    labels = dict(collect_sorted_rows(connected_components(edges)))
    assert labels.keys() == {1, 2, 3, 7, 8}
    assert labels[1] == labels[2] == labels[3] != labels[7] == labels[8]

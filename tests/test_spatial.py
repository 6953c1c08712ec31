"""Tests for spatial operators against brute-force results, covering dense clusters, the antimeridian and the pole."""

import numpy as np
import pytest

from stayscope.functions.geo import EARTH_RADIUS_M
from stayscope.operators.density import density_clusters
from stayscope.operators.listings import with_position
from stayscope.operators.neighbours import nearest
from tests.support import assert_same_rows

DEGREES_PER_METRE = 180 / np.pi / EARTH_RADIUS_M


@pytest.fixture(scope="module")
def places():
    rng = np.random.default_rng(0)

    def make_cluster(latitude, longitude, stddev_m, count):
        return np.array([latitude, longitude]) + rng.normal(
            0, stddev_m * DEGREES_PER_METRE, (count, 2)
        )

    def make_parallel_lines(longitude, gap_m):
        line = np.linspace(0, 90, 60)[:, None] * np.array([1, 1]) / np.sqrt(2)
        offset = gap_m * np.array([1, -1]) / np.sqrt(2)
        return np.vstack([line, line + offset]) * DEGREES_PER_METRE + np.array(
            [0, longitude]
        )

    coordinates = np.vstack(
        [
            make_cluster(10, 20, 900, 300),
            make_cluster(10, 20, 0.5, 150),
            make_cluster(10.002, 20, 0, 150),
            make_cluster(-30, 180, 300, 100),
            np.column_stack(
                [90 - rng.uniform(0, 0.005, 60), rng.uniform(-180, 180, 60)]
            ),
            make_parallel_lines(40, 199.5),
            make_parallel_lines(50, 203),
        ]
    )
    coordinates[:, 1] = (coordinates[:, 1] + 180) % 360 - 180
    return rng.permutation(coordinates)


@pytest.fixture(scope="module")
def metres(places):
    lat, lon = np.radians(places).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))


@pytest.fixture(scope="module")
def points(spark, places):
    rows = [
        ("A", index, *coordinates) for index, coordinates in enumerate(places.tolist())
    ]
    return with_position(
        spark.createDataFrame(
            rows, "city string, id bigint, latitude double, longitude double"
        )
    )


def test_nearest_neighbours_match_brute_force(points, metres):
    expected = []
    for point, distances in enumerate(metres):
        order = np.argsort(np.round(distances * 1000), kind="stable").tolist()
        neighbours = [
            other for other in order if other != point and distances[other] <= 1000
        ][:5]
        expected += [
            (point, rank, other) for rank, other in enumerate(neighbours, start=1)
        ]
    assert_same_rows(
        nearest(points, ["city"], 5, 1000).select("id", "rank", "other.id"), expected
    )


def test_density_clusters_match_brute_force(points, metres):
    adjacency = metres <= 200
    is_core = adjacency.sum(axis=1) >= 5
    noise_label = len(adjacency)
    labels = np.arange(noise_label)
    while not np.array_equal(
        min_labels := np.where(adjacency & is_core, labels, noise_label).min(axis=1),
        labels,
    ):
        labels = min_labels
    expected = [
        (
            (point, "noise", None)
            if label == noise_label
            else (point, "core" if is_core[point] else "border", label)
        )
        for point, label in enumerate(labels.tolist())
    ]
    result = density_clusters(points, ["city"], 200, 5, leaf_points=6)
    assert_same_rows(result.select("id", "role", "cluster"), expected)

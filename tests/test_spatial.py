"""Tests that the grid-based spatial join finds all matches anywhere on the globe."""

from random import Random

import pytest

from skyledger.operators.proximity import count_nearby_airliners
from tests.comparing import assert_same_rows
from tests.one_at_a_time import distance

_random = Random(5)


def generate_points(count: int) -> list[dict]:
    """Generate random points near both poles, along the antimeridian and across the globe."""
    regions = [
        ((89.5, 90), (-180, 180)),
        ((-90, -89.7), (-180, 180)),
        ((-90, 90), (-180, 180)),
    ]
    regions += [
        ((60, 60.6), (179.5, 180)),
        ((60, 60.6), (-180, -179.5)),
        ((90, 90), (180, 180)),
    ]
    return [
        dict(
            latitude=_random.uniform(*lat_range), longitude=_random.uniform(*lon_range)
        )
        for lat_range, lon_range in _random.choices(
            regions, [3, 3, 6, 3, 3, 1], k=count
        )
    ]


AIRPORTS = [
    location
    | dict(
        airport_id=airport_id,
        airspace_radius=_random.choice([5, 30, 150, 2500, 15_000, None]),
    )
    for airport_id, location in enumerate(generate_points(30))
]
POINTS = [
    location
    | dict(airliner_id=airliner_id, time=0, altitude=_random.choice([0, 600, 601]))
    for airliner_id, location in enumerate(generate_points(300))
]


@pytest.fixture
def airports(spark):
    return spark.createDataFrame(AIRPORTS)


@pytest.fixture
def points(spark):
    return spark.createDataFrame(POINTS)


@pytest.mark.usefixtures("as_if_large")
def test_tiling_dense_cells_counts_each_neighbour_exactly_once(points):
    expected = []
    for point in POINTS:
        candidates = (
            other
            for other in POINTS
            if other is not point and abs(other["altitude"] - point["altitude"]) <= 600
        )
        nearby_distances = [
            km for other in candidates if (km := distance(point, other)) <= 20
        ]
        expected += (
            [(point["airliner_id"], 0, len(nearby_distances), min(nearby_distances))]
            if nearby_distances
            else []
        )
    assert_same_rows(count_nearby_airliners(points, "time", 20, 600), expected)

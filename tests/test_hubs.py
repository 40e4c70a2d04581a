"""Test the amount of sequential work at hub airports and the number of passes needed for repeated rejections."""

from random import Random

import pytest
from skyledger.plans.assignment import assign_controllers, assign_landing_airstrips
from tests.building import flight, link, read_tables, make_requests, write_tables
from tests.comparing import assert_same_rows
from tests.one_at_a_time import AirlineReferenceModel


def make_airport_tables(*airstrip_counts: int) -> dict[str, list[dict]]:
    """Build airport and airstrip tables, with airport IDs from 1 and airstrip IDs from ``10 * airport_id``."""
    airports = list(enumerate(airstrip_counts, 1))
    strips = [
        dict(airstrip_id=10 * airport_id + n, airport_id=airport_id)
        for airport_id, count in airports
        for n in range(count)
    ]
    return {
        "airport": [dict(airport_id=airport_id) for airport_id, _ in airports],
        "airstrip": strips,
    }


def landings(*id_pairs: tuple[int, int]) -> list[dict]:
    return make_requests(
        *(
            dict(kind="assign_landing", flight_id=flight_id, airport_id=airport_id)
            for flight_id, airport_id in id_pairs
        )
    )


def expected_request_outcomes(source, assigned_column: str) -> list[tuple]:
    airline = AirlineReferenceModel(read_tables(source))
    responses = (
        (row["request_id"], getattr(airline, row["kind"])(row))
        for row in airline.tables["service_request"]
    )
    return [
        (request_id, response["outcome"], response.get(assigned_column))
        for request_id, response in responses
    ]


def test_rejected_flight_is_reevaluated_at_any_airport(spark, as_if_large, tmp_path):
    rng = Random(1)
    source = write_tables(
        tmp_path,
        **make_airport_tables(2, 2, 1),
        flight=[
            flight(flight_id, 7, rng.randrange(-300, 100), rng.randrange(100, 250))
            for flight_id in range(40)
        ],
        flight_airstrip=[
            link(flight_id, rng.choice([10, 20, 30]), "takeoff")
            for flight_id in range(40)
        ],
        service_request=landings(
            *((rng.randrange(40), rng.choice([1, 1, 2, 2, 3])) for _ in range(150))
        ),
    )
    result_df = assign_landing_airstrips(spark, source).select(
        "request_id", "outcome", "airstrip_id"
    )
    assert_same_rows(result_df, expected_request_outcomes(source, "airstrip_id"))

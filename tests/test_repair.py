"""Test that repair shuffles only reports that can affect flight times, while using all reports to detect late data."""

import pytest
from skyledger.plans import flight_state
from skyledger.sources.warehouse import open_database
from tests.building import at, flight, link, make_reports, write_tables
from tests.comparing import assert_same_rows

TAKING_OFF = ((0, 0), 150, 450, "ready_for_takeoff")
CRUISING = ((2, 0), 9000, 800, "in_flight")
AT_ORIGIN = ((0, 0), 0, 0, "faulty")
AT_DESTINATION = ((5, 0), 0, 5, "in_flight")


def write_single_flight_tables(path, feed: list[dict]):
    return write_tables(
        path,
        airport=[dict(airport_id=1), dict(airport_id=2, latitude=5)],
        airstrip=[dict(airstrip_id=i, airport_id=i) for i in (1, 2)],
        flight=[flight(1, 7, 100, 200)],
        flight_airstrip=[link(1, 1, "takeoff"), link(1, 2, "landing")],
        airliner_position=feed,
    )


@pytest.mark.parametrize(
    "lacking", [[], ["report_id", "airliner_id", "time", "status"]]
)
def test_repair_is_noop_without_valid_reports(spark, tmp_path, lacking):
    # Synthetic takeoff reports, each with a null in one required column.
    feed = [
        make_reports((7, 101, *TAKING_OFF))[0] | {column: None} for column in lacking
    ]
    source = write_single_flight_tables(tmp_path / "source", feed)
    output = tmp_path / "output"
    assert flight_state.repair_late_positions(spark, source, output).isEmpty()
    assert_same_rows(
        open_database(spark, output).flight, open_database(spark, source).flight
    )

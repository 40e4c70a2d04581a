"""Test schedule invariants. The resources assigned to each slot are sampled at random."""

from collections import Counter

from skyledger.plans.flights import daily_double_bookings
from skyledger.plans.planning import book_planned_flights, plan_flight_schedule
from tests.building import at, make_requests, write_tables
from tests.one_at_a_time import ARRIVAL, DEPARTURE, AirlineReferenceModel

SHARED_DRAWS = [
    ("takeoff_airstrip_id", "airstrip", "origin_id"),
    ("landing_airstrip_id", "airstrip", "destination_id"),
    ("departure_controller_id", "flight_controller", "origin_id"),
    ("arrival_controller_id", "flight_controller", "destination_id"),
]


def validate_slot(airline: AirlineReferenceModel, slot) -> tuple:
    """Return the slot's rejection reason, if any, and the latest stored flight on its route with a valid schedule."""

    def get_airport_id(flight: dict, usage: str) -> int | None:
        return (airline.airstrip_for(flight, usage) or {}).get("airport_id")

    flights = airline.flight.values()
    route_flights = [
        row
        for row in flights
        if (get_airport_id(row, "takeoff"), get_airport_id(row, "landing")) == slot[3:5]
    ]
    valid_flights = [row for row in route_flights if row[DEPARTURE] < row[ARRIVAL]]
    booked_ids = {row["flight_id"] for row in airline.flights_of[slot.airliner_id]}
    booked_ids |= (
        airline.crews[slot.first_pilot_id] | airline.crews[slot.second_pilot_id]
    )
    violations = {
        "incomplete": not slot.complete,
        "same_airport": slot.origin_id == slot.destination_id,
        "no_timetable": not valid_flights,
        "double_booking": slot.flight_date
        in {row[DEPARTURE].date() for row in flights if row["flight_id"] in booked_ids},
    }
    latest_flight = max(
        valid_flights, key=lambda row: (row[DEPARTURE], row["flight_id"]), default=None
    )
    return (
        next(
            (reason for reason, is_violated in violations.items() if is_violated), None
        ),
        latest_flight,
    )


def test_resource_sampling_is_approximately_uniform(spark, tmp_path):
    plan = dict(
        departure_airport_name="A",
        arrival_airport_name="A",
        number_of_days=1500,
        flights_per_day=2,
    )
    titles = ["pilot", "flight_controller"] * 6
    source = write_tables(
        tmp_path,
        airport=[dict(airport_id=1, name="A")],
        airstrip=[dict(airstrip_id=strip_id, airport_id=1) for strip_id in range(6)],
        airliner=[
            dict(airliner_id=airliner_id, airport_id=1) for airliner_id in range(6)
        ],
        employee=[
            dict(employee_id=employee_id, airport_id=1, title=title)
            for employee_id, title in enumerate(titles)
        ],
        service_request=make_requests(
            dict(kind="plan_route", event_time=at(0), **plan)
        ),
    )
    schedule = plan_flight_schedule(spark, source).toArrow()
    for column in schedule.column_names[5:-1]:
        counts = Counter(schedule[column].to_pylist())
        assert len(counts) == 6 and all(
            420 < count < 580 for count in counts.values()
        ), column

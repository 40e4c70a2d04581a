"""Scenario tests for assignments, status rules and reports, including boundary cases."""

import pytest

from skyledger.plans import assignment, changes, flight_state, reports as management
from skyledger.schema import (
    FAULTY,
    IN_FLIGHT,
    READY_FOR_TAKEOFF,
    READY_TO_LAND,
    UNDER_CHECK,
    WAITING,
)
from skyledger.sources.warehouse import open_database
from tests.building import at, flight, link, make_reports, make_requests, write_tables
from tests.comparing import assert_same_rows, collect_rows

NORTH = (55.972778, 37.414722)
SOUTH = (43.45, 39.956667)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def airline(tmp_path):
    """Return a table writer with default airports 1 (airstrips 1-6, controllers 4-6) and 4 (airstrip 18)."""

    def write_source(**tables):
        default_tables = dict(
            airport=[
                dict(airport_id=1, latitude=NORTH[0], longitude=NORTH[1], altitude=192),
                dict(airport_id=4, latitude=SOUTH[0], longitude=SOUTH[1], altitude=27),
            ],
            airstrip=[
                dict(
                    airstrip_id=airstrip_id,
                    airport_id=4 if airstrip_id == 18 else 1,
                    current_status="not_free",
                )
                for airstrip_id in (1, 2, 3, 4, 5, 6, 18)
            ],
            airliner=[
                dict(airliner_id=airliner_id, airport_id=4)
                for airliner_id in range(24, 30)
            ],
            employee=[
                dict(employee_id=i, airport_id=1, title="flight_controller")
                for i in (4, 5, 6)
            ],
        )
        return write_tables(tmp_path / "source", **(default_tables | tables))

    return write_source


def make_crew_links(*pairs: tuple[int, int]) -> list[dict]:
    return [
        dict(flight_id=flight_id, employee_id=employee_id)
        for flight_id, employee_id in pairs
    ]


def test_assigns_least_loaded_controller_and_reports_rejection_reasons(spark, airline):
    requests = [(29, 1), (24, 1), (26, 1), (30, 1), (25, 4), (None, 1)]
    source_dir = airline(
        flight=[flight(n, 23 + n, 0, 60 * n) for n in range(1, 7)]
        + [flight(7, 30, -180, -60, -180, -60)],
        flight_employee=make_crew_links((1, 4), (2, 4), (3, 5), (4, 5), (5, 6), (7, 6)),
        service_request=make_requests(
            *(
                dict(kind="assign_controller", airliner_id=a, airport_id=b)
                for a, b in requests
            )
        ),
    )
    assert sorted(collect_rows(assignment.assign_controllers(spark, source_dir))) == [
        (1, 6, 6, "assigned", "Flight controller 6 assigned to flight 6"),
        (2, 1, None, "duplicate", None),
        (3, 3, 4, "assigned", "Flight controller 4 assigned to flight 3"),
        (
            4,
            None,
            None,
            "no_active_flight",
            "Error: for the aircraft 30 no active flight found",
        ),
        (
            5,
            2,
            None,
            "no_controller",
            "Error: There are no available flight controllers at the airport 4",
        ),
        (6, None, None, "no_active_flight", None),
    ]


def test_concurrent_landings_are_assigned_to_least_loaded_airstrips(spark, airline):
    arrivals = [(0, 90), (10, 96), (20, 102), (15, 105), (12, 99), (5, 93)]
    departures = [
        (93, 180),
        (96, 213),
        (99, 210),
        (102, 207),
        (105, 201),
        (108, 198),
        (111, 204),
    ]
    source_dir = airline(
        flight=[
            flight(i, i, *times) for i, times in enumerate(arrivals + departures, 1)
        ],
        flight_airstrip=[
            link(i, airstrip_id, "takeoff")
            for i, airstrip_id in enumerate([3, 4, 4, 5, 5, 6, 6], 7)
        ],
        service_request=make_requests(
            *(
                dict(kind="assign_landing", flight_id=n, airport_id=1)
                for n in range(1, 7)
            )
        ),
    )
    load_df = (
        assignment.airstrip_window_load(spark, source_dir)
        .where("request_id = 1")
        .orderBy("airstrip_id")
    )
    assert [row.flight_num for row in load_df.collect()] == [0, 0, 1, 2, 2, 2]
    assignments_df = assignment.assign_landing_airstrips(spark, source_dir).orderBy(
        "request_id"
    )
    assert [row.airstrip_id for row in assignments_df.collect()] == [1, 2, 1, 2, 3, 1]


def test_approach_starts_at_twenty_kilometres(spark, airline):
    def north_of_airport(latitude: float) -> tuple:
        return latitude, NORTH[1]

    source_dir = airline(
        flight=[
            flight(1, 24, 0, 120, 1),
            flight(2, 25, 0, 120, 1),
            flight(3, 25, 200, 300),
        ],
        flight_airstrip=[link(1, 1, "landing"), link(2, 1, "landing")],
        airliner_position=make_reports(
            (24, 1, (43.552406, 39.981640), 1000, 450, IN_FLIGHT),
            (24, 2, north_of_airport(56.107778), 5000, 800, IN_FLIGHT),
            (24, 3, north_of_airport(56.152642), 5000, 800, FAULTY),
            (24, 4, north_of_airport(56.152643), 5000, 800, IN_FLIGHT),
            (25, 5, NORTH, 500, 300, IN_FLIGHT),
            (26, 6, NORTH, 500, 300, IN_FLIGHT),
        ),
    )
    marked_df = (
        flight_state.mark_approach(spark, source_dir)
        .orderBy("time")
        .selectExpr("round(distance_km, 3)", "status")
    )
    assert collect_rows(marked_df) == [
        (1393.085, IN_FLIGHT),
        (15.011, READY_TO_LAND),
        (20.0, READY_TO_LAND),
        (20.0, IN_FLIGHT),
        (None, IN_FLIGHT),
        (None, IN_FLIGHT),
    ]


def test_replay_records_actual_flight_times_and_frees_both_airstrips(
    spark, airline, tmp_path
):
    steps = [
        ((0, NORTH, 193, 5, READY_TO_LAND), (None, "rejected", None)),
        ((1, SOUTH, 127, 400, READY_FOR_TAKEOFF), (READY_FOR_TAKEOFF, None, None)),
        ((2, SOUTH, 126, 401, READY_FOR_TAKEOFF), (READY_FOR_TAKEOFF, None, None)),
        ((3, SOUTH, 127, 401, READY_FOR_TAKEOFF), (IN_FLIGHT, "takeoff", 1)),
        ((4, SOUTH, None, 401, READY_FOR_TAKEOFF), (READY_FOR_TAKEOFF, None, None)),
        ((129, NORTH, 193, 10, IN_FLIGHT), (READY_TO_LAND, None, None)),
        ((130, NORTH, 193, 5, IN_FLIGHT), (WAITING, "landing", 1)),
        ((131, NORTH, 193, 0, READY_TO_LAND), (WAITING, "landing", None)),
        ((132, NORTH, 193, 0, UNDER_CHECK), (UNDER_CHECK, None, None)),
    ]
    source_dir = airline(
        flight=[flight(1, 24, 0, 120)],
        flight_airstrip=[link(1, 18, "takeoff"), link(1, 1, "landing")],
        airliner_position=make_reports(*((24, *position) for position, _ in steps)),
    )
    result_df = flight_state.replay_positions(spark, source_dir, tmp_path / "output")
    assert collect_rows(
        result_df.orderBy("time").select("status", "event", "flight_id")
    ) == [expected for _, expected in steps]
    db = open_database(spark, tmp_path / "output")
    assert collect_rows(db.flight) == [(1, 24, at(0), at(120), at(3), at(130))]
    assert_same_rows(
        db.airstrip.where("current_status = 'free'").select("airstrip_id"),
        [(1,), (18,)],
    )


def test_repeated_landing_reports_close_all_open_flights(spark, airline):
    source_dir = airline(
        flight=[
            flight(i, 24 + i // 41, -500 + i, -400 + i, -450) for i in range(1, 42)
        ],
        flight_airstrip=[link(i, 1, "landing") for i in range(1, 42)],
        airliner_position=make_reports(
            *((a, m, NORTH, 192, 0, READY_TO_LAND) for m in range(50) for a in (24, 25))
        ),
    )
    landings_df = (
        flight_state.replay_positions(spark, source_dir)
        .where("flight_id IS NOT NULL")
        .select("time", "flight_id")
    )
    assert_same_rows(
        landings_df, [(at(40 - i), i) for i in range(1, 41)] + [(at(0), 41)]
    )


def test_inspection_inherits_position_from_inspection_appended_by_previous_run(
    spark, airline, tmp_path
):
    positions = make_reports(
        (24, 0, NORTH, 192, 0, WAITING), (24, 50, SOUTH, 27, 0, READY_FOR_TAKEOFF)
    )
    requests = make_requests(
        dict(kind="inspection", airliner_id=24, event_time=at(10), new_state="started"),
        dict(kind="inspection", airliner_id=24, event_time=at(20), new_state="failed"),
    )
    for received_requests in (requests[:1], requests):
        source_dir = airline(
            airliner_position=positions, service_request=received_requests
        )
        result_df = flight_state.apply_inspections(
            spark, source_dir, tmp_path / "output"
        )
    assert_same_rows(
        result_df.select("status", "altitude"), [(UNDER_CHECK, 192), (FAULTY, 192)]
    )


def test_one_month_lookback_from_march_31_starts_at_end_of_february(spark, airline):
    now = MINUTES_PER_DAY
    month_ago = -30 * MINUTES_PER_DAY
    departures = [month_ago - 1, month_ago, now, now + 1]
    tables = dict(
        flight=[
            flight(flight_id, 24, minute, minute + 60)
            for flight_id, minute in enumerate(departures, 1)
        ],
        flight_employee=make_crew_links((1, 4), (2, 5), (3, 5), (3, 6), (4, 4)),
    )
    source_dir = airline(
        airliner_position=make_reports((24, now, NORTH, 0, 0, FAULTY)), **tables
    )
    ranking_df = management.busiest_controllers(spark, source_dir).select(
        "place", "employee_id", "flight_num"
    )
    assert collect_rows(ranking_df) == [(1, 5, 2), (2, 6, 1)]
    assert management.busiest_controllers(spark, airline(**tables)).isEmpty()


def test_inspection_is_overdue_only_when_current_wait_exceeds_twelve_hours(
    spark, airline
):
    history = [
        (26, -900, WAITING),
        (24, -1, WAITING),
        (25, 0, WAITING),
        (26, 10, FAULTY),
        (26, 720, WAITING),
    ]
    source_dir = airline(
        flight=[flight(1, 24, -90, -30, -90, -1), flight(2, 24, -90, -30, -90, 0)],
        airliner_position=make_reports(
            *(
                (airliner, minute, NORTH, 0, 0, status)
                for airliner, minute, status in history
            )
        ),
    )
    assert collect_rows(management.overdue_inspections(spark, source_dir)) == [
        (24, at(-1), 1)
    ]


@pytest.mark.parametrize(
    "links, airports_left, flights_left",
    [([], [], []), (make_crew_links((1, 4)), [(4,)], [(1,)])],
)
def test_crewed_flight_blocks_deletion_of_base_airport(
    spark, airline, tmp_path, links, airports_left, flights_left
):
    source_dir = airline(
        flight=[flight(1, 24, 0, 120)],
        flight_airstrip=[link(1, 1, "landing")],
        flight_employee=links,
        service_request=make_requests(
            dict(kind="delete_airport", airport_id=1),
            dict(kind="delete_airport", airport_id=4),
        ),
    )
    changes.delete_airports(spark, source_dir, tmp_path / "output")
    db = open_database(spark, tmp_path / "output")
    assert collect_rows(db.airport.select("airport_id")) == airports_left
    assert collect_rows(db.flight.select("flight_id")) == flights_left
    assert collect_rows(db.employee.select("airport_id")) == [(None,)] * 3
    assert db.flight_airstrip.isEmpty()

"""Generators for a small random airline dataset full of edge cases. All values, including corrupt ones, are synthetic.

Times and locations come from short lists, so ties and boundary values are common. The data is skewed: one airliner
sends half of the reports.
"""

from datetime import timedelta
from random import Random
from skyledger.schema import AIRLINER_STATUSES, BUNDLE_CREW
from tests.building import at, flight, link

# Two airports 17 km apart, two straddling the antimeridian, one near the pole, one with latitude > 90, and one isolated.
_AIRPORT_COORDINATES = [
    (50, 10),
    (50.15, 10),
    (-17, 179.95),
    (-17, -179.9),
    (89.9, 40),
    (90.15, 220),
    (0, -100),
]
_EDGE_CASE_NAMES = [
    "Adler",
    " adler",
    "Ёлкина",
    'say "hi", \\n',
    "two\r\nlines\n",
    "",
    "NULL",
    "Zoë",
    "\U0001d49c",
    "\uff5a",
]
_NAN = float("nan")
_INVALID_REPORT_OVERRIDES = [
    {"status": "taxiing"},
    {"altitude": 20000},
    {"longitude": 181},
]
_INVALID_REPORT_OVERRIDES += [
    {name: None} for name in ("status", "time", "airliner_id")
]


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, share: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_master_data(rng: Random) -> dict[str, list[dict]]:
    def generate_dimensions() -> dict:
        return {
            dim: _maybe_edge_case(rng, rng.choice([30, 40]), None, _NAN)
            for dim in ("width", "length", "height")
        }

    def generate_hangars(first_id: int) -> list | None:
        ids = [_maybe_edge_case(rng, first_id + i, None) for i in range(5)]
        hangars = [
            dict(
                hangar_id=hangar_id,
                latitude=_maybe_edge_case(rng, 1, 91),
                **generate_dimensions(),
            )
            for hangar_id in ids
        ]
        return _maybe_edge_case(rng, [*hangars, None], None, [], share=0.2)

    def generate_full_name() -> dict:
        names = {
            part: _maybe_edge_case(rng, "Abel", *_EDGE_CASE_NAMES, share=0.5)
            for part in ("lastname", "firstname")
        }
        return names | {"patronymic": rng.choice([None, *_EDGE_CASE_NAMES])}

    airports = [
        dict(
            airport_id=airport_id,
            latitude=latitude,
            longitude=longitude,
            altitude=[100, -20, 100, 2000, 0, 0, 1999][airport_id - 1],
            airspace_radius=[
                100,
                15,
                150,
                10,
                300,
                100,
                rng.choice([None, 0, -5, 9000, 30000]),
            ][airport_id - 1],
            name=["North", "South", "North", None, "Pole", "Beyond", "Far"][
                airport_id - 1
            ],
            hangars=generate_hangars(10 * airport_id),
        )
        for airport_id, (latitude, longitude) in enumerate(_AIRPORT_COORDINATES, 1)
    ]
    airstrip_airport_ids = [1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 99]
    statuses = ["free", "not_free", "not_free", "not_free", "Free"]
    titles = ["pilot", "pilot", "flight_controller", "flight_controller", "mechanic"]
    return {
        "airport": airports,
        "airstrip": [
            dict(
                airstrip_id=airstrip_id,
                airport_id=airport_id,
                current_status=rng.choice(statuses),
            )
            for airstrip_id, airport_id in enumerate(airstrip_airport_ids, 1)
        ],
        "airliner": [
            dict(
                airliner_id=airliner_id,
                airport_id=airport_id,
                model=rng.choice(["A", None]),
                **generate_dimensions(),
            )
            for airliner_id, airport_id in enumerate([1, 1, 1, 1, 99, 2, 3, 3], 1)
        ],
        "employee": [
            dict(
                employee_id=employee_id,
                airport_id=_maybe_edge_case(rng, rng.choice([1, 1, 2, 3]), None, 99),
                title=_maybe_edge_case(rng, rng.choice(titles), "Pilot", "x"),
                age=_maybe_edge_case(rng, 40, 18, 19, 79, 80),
                **generate_full_name(),
            )
            for employee_id in range(1, 41)
        ],
        "passenger": [
            dict(
                passenger_id=i,
                passport_number=_maybe_edge_case(rng, f"P{i // 2}", "9" * 21, "p1"),
                **generate_full_name(),
            )
            for i in range(1, 21)
        ],
    }


def _generate_flights(rng: Random) -> dict[str, list[dict]]:
    flights, links, crews, tickets = [], [], [], []
    for flight_id in rng.sample(range(1, 91), 90):
        airliner_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9])
        departure = 30 * rng.randrange(-6, 14) + _maybe_edge_case(
            rng, 0, -1440, 1440, -50_000, share=0.2
        )
        arrival = departure + _maybe_edge_case(rng, rng.choice([30, 60, 90]), 0, -30)
        actual_departure = _maybe_edge_case(
            rng, departure + rng.choice([0, 15, 20, 30, 60]), None, share=0.3
        )
        actual_arrival = (
            departure + 60
            if actual_departure is None
            else actual_departure
            + _maybe_edge_case(rng, rng.choice([10, 45, 60]), 0, -5)
        )
        actual_arrival = _maybe_edge_case(
            rng, actual_arrival, None, share=0.9 if actual_departure is None else 0.3
        )
        if flight_id % 30:
            flights.append(
                flight(
                    flight_id,
                    airliner_id,
                    departure,
                    arrival,
                    actual_departure,
                    actual_arrival,
                )
            )
        usages = [usage for usage in ("takeoff", "landing") if rng.random() < 0.75]
        usages += _maybe_edge_case(rng, [], ["landing"], [None], ["Landing"], share=0.2)
        airstrip_ids = rng.sample(
            _maybe_edge_case(rng, range(1, 7), range(1, 13), share=0.5), len(usages)
        )
        links += [
            link(flight_id, airstrip_id, usage)
            for airstrip_id, usage in zip(airstrip_ids, usages)
        ]
        crew_ids = rng.sample(
            [*range(1, 31), 77], rng.choice([0, 3, 8]) if airliner_id < 6 else 0
        )
        crews += [
            dict(flight_id=flight_id, employee_id=employee_id)
            for employee_id in crew_ids
        ]
        passenger_ids = [
            _maybe_edge_case(rng, rng.randint(1, 22), None, 1, share=0.4)
            for _ in range(rng.randrange(7))
        ]
        tickets += [
            dict(flight_id=flight_id, passenger_id=passenger_id)
            for passenger_id in passenger_ids
        ]
    numbered_tickets = [
        ticket | {"ticket_number": 100_000_000 + 2 * i}
        for i, ticket in enumerate(tickets)
    ]
    return {
        "flight": flights,
        "flight_airstrip": links,
        "flight_employee": crews,
        "flight_ticket": numbered_tickets,
    }


def _generate_reports(rng: Random) -> list[dict]:
    rows = []
    for airliner_id in range(1, 11):
        minute = -200
        for _ in range(70 if airliner_id == 1 else 9):
            latitude, longitude = _maybe_edge_case(
                rng,
                rng.choice(_AIRPORT_COORDINATES[:3]),
                *_AIRPORT_COORDINATES[3:5],
                (-60, 70),
                share=0.25,
            )
            status, velocity = rng.choice(
                [
                    ("ready_for_takeoff", 450),
                    ("ready_to_land", 5),
                    ("in_flight", 700),
                    ("in_flight", 0),
                ]
                + [
                    ("waiting_to_be_checked_by_a_mechanic", 0),
                    (rng.choice(AIRLINER_STATUSES), 9.99),
                ]
            )
            latitude -= rng.choice([0, 0, 0.1, 0.5])
            for _ in range(rng.choice([1, 2, 6])):
                minute += (
                    rng.choice([0.5, 2.5, 5])
                    if airliner_id == 1
                    else rng.choice([5, 10, 30, 60])
                )
                report = dict(
                    airliner_id=airliner_id,
                    time=at(minute)
                    + timedelta(microseconds=_maybe_edge_case(rng, 0, 1, -1)),
                    received_at=at(minute + _maybe_edge_case(rng, 0, 15, 60, 200)),
                    latitude=latitude,
                    longitude=longitude,
                    altitude=_maybe_edge_case(
                        rng, rng.choice([199, 200]), None, 79, 80, 800, 801, share=0.3
                    ),
                    velocity=_maybe_edge_case(rng, velocity, 400, 10),
                    status=status,
                    pitch=rng.choice([None, _NAN, 2.0]),
                )
                rows.append(
                    report
                    | _maybe_edge_case(rng, {}, *_INVALID_REPORT_OVERRIDES, share=0.06)
                )
                if rng.random() < 0.08:
                    rows.append(
                        report
                        | {
                            "status": rng.choice(AIRLINER_STATUSES),
                            "received_at": at(minute + 5),
                        }
                    )
            minute += _maybe_edge_case(
                rng,
                0,
                720,
                share=0.3 if airliner_id > 1 and status.startswith("waiting") else 0,
            )
    rows.sort(key=lambda row: row["received_at"])
    return [row | {"report_id": i**3} for i, row in enumerate(rows, -5)]


def _generate_bundle(rng: Random, bundle_id: int, reports: list[dict]) -> dict:
    def maybe_rare_edge_case(default: object, *edge_cases: object) -> object:
        return _maybe_edge_case(rng, default, *edge_cases, share=0.025)

    existing_report = rng.choice(
        [report for report in reports if report["airliner_id"] == 1 and report["time"]]
    )
    positions = [
        dict(
            altitude=_maybe_edge_case(
                rng,
                "812.5",
                None,
                "-2.5",
                " +7 ",
                "19999.5",
                "32767.5",
                "1e3",
                "",
                "\t5",
                "5.",
            ),
            latitude=maybe_rare_edge_case(
                "55.98339479690303",
                "90.0000005",
                "99.9999995",
                None,
                "\u0665",
                "0" * 50 + "1.5",
            ),
            longitude=maybe_rare_edge_case(" -179.9999995 ", ".5", "1,5"),
            time=maybe_rare_edge_case(
                str(at(5000 + rng.randrange(60))),
                str(existing_report["time"]),
                "2025-02-29 10:00:00",
            ),
            velocity=maybe_rare_edge_case("0.005", "9999.995", "nan"),
            status=maybe_rare_edge_case("in_flight", None, "In_flight"),
        )
        for _ in range(rng.randrange(3))
    ]
    # Most bundles share a passport number with each neighbour, so rejecting one affects whether the next is accepted.
    passport_numbers = [f"N{bundle_id}", f"N{bundle_id + 3}"]
    passport_numbers.append(
        maybe_rare_edge_case(
            f"own {bundle_id}", "P3", passport_numbers[0], "9" * 21, None
        )
    )
    passengers = [
        dict(
            lastname=rng.choice(_EDGE_CASE_NAMES),
            firstname=maybe_rare_edge_case("A", None),
            passport_number=number,
            citizenship="Land",
        )
        for number in passport_numbers
    ]
    return dict(
        bundle_id=bundle_id,
        airliner_id=maybe_rare_edge_case(rng.choice([1, 2]), None, 55),
        scheduled_departure_time=maybe_rare_edge_case(
            "2025-03-30 02:30:00", None, "2025-03-30T02:30:00", "2025-03-30 02:30:00\n"
        ),
        scheduled_arrival_time=maybe_rare_edge_case(
            "2025-03-30 04:00:00.5",
            "2025-03-30 24:00:00",
            "2025-03-30 04:00:00.1234567",
        ),
        actual_departure_time=maybe_rare_edge_case("2025-03-30 02:31:00.000001", None),
        actual_arrival_time=_maybe_edge_case(
            rng, "2025-03-30 04:00:00", None, "2025-03-30 02:31:00.000001"
        ),
        takeoff_airstrip_id=maybe_rare_edge_case(1, None, 4, 55),
        landing_airstrip_id=4,
        **{
            role: maybe_rare_edge_case(employee_id, 1, 77)
            for employee_id, role in enumerate(BUNDLE_CREW, 1)
        },
        tickets_num=rng.choice([None, -1, 0, 3, 14]),
        positions=maybe_rare_edge_case(positions, None, [None]),
        passengers=_maybe_edge_case(rng, passengers, None, [], [None]),
    )

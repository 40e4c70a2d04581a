"""Naive reference implementations of the order-dependent jobs, processing events sequentially with full table scans."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from skyledger.schema import (
    AIRLINER_STATUSES,
    BUNDLE_CREW,
    FLIGHT_TIMES,
    PASSENGER_DETAILS,
    WAITING,
)

HALF_HOUR = timedelta(minutes=30)
DEPARTURE, ARRIVAL, DEPARTED, ARRIVED = FLIGHT_TIMES


def distance(a: dict, b: dict) -> float:
    """Return the great-circle distance in km, using chord length to stay independent of the haversine formula."""

    def to_unit_vector(point: dict) -> tuple:
        lat = math.radians(point["latitude"])
        lon = math.radians(point["longitude"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def deduplicate_and_sort_by_id(
    rows: list[dict], id_column: str, kind: str | None = None
) -> list[dict]:
    rows_by_id = {
        row[id_column]: row for row in rows if kind is None or row["kind"] == kind
    }
    return [rows_by_id[row_id] for row_id in sorted(rows_by_id)]


def broken_rule(report: dict) -> str | None:
    if any(
        report[name] is None
        for name in (
            "airliner_id",
            "latitude",
            "longitude",
            "time",
            "velocity",
            "status",
        )
    ):
        return "required"
    if report["status"] not in AIRLINER_STATUSES:
        return "enum"
    if (report["altitude"] or 0) >= 20000:
        return "range"
    return (
        "coordinates"
        if abs(report["latitude"]) > 90 or abs(report["longitude"]) > 180
        else None
    )


def kept(feed: list[dict], drop_late: bool = False) -> list[dict]:
    first_reports, latest_times = {}, {}
    for report in deduplicate_and_sort_by_id(feed, "report_id"):
        if not broken_rule(report):
            airliner_id = report["airliner_id"]
            time = report["time"]
            if not drop_late or time > latest_times.get(airliner_id, datetime.min):
                first_reports.setdefault((airliner_id, time), report)
                latest_times[airliner_id] = time
    return [first_reports[key] for key in sorted(first_reports)]


class AirlineReferenceModel:
    """In-memory model that holds the tables as dicts and has a handler for each event type."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        for name in (
            "airport",
            "airstrip",
            "airliner",
            "employee",
            "passenger",
            "flight",
        ):
            setattr(self, name, {row[f"{name}_id"]: dict(row) for row in tables[name]})
        self.links = defaultdict(dict)
        self.crews = defaultdict(set)
        self.flights_of = defaultdict(list)
        for row in tables["flight_airstrip"]:
            self.links[row["flight_id"]][row["airstrip_id"]] = row["usage_type"]
        for row in tables["flight_employee"]:
            self.crews[row["employee_id"]].add(row["flight_id"])
        for flight in self.flight.values():
            self.flights_of[flight["airliner_id"]].append(flight)
        self.positions = {}
        self.claimed = set()
        self.last_report = {}
        self.live_status = {}

    def airstrip_for(self, flight: dict, usage: str) -> dict | None:
        strip_ids = sorted(
            strip_id
            for strip_id, usage_type in self.links[flight["flight_id"]].items()
            if usage_type == usage
        )
        linked_strips = map(self.airstrip.get, strip_ids)
        return next(
            (
                strip
                for strip in linked_strips
                if strip and strip["airport_id"] in self.airport
            ),
            None,
        )

    def last_open(
        self,
        airliner_id: int,
        order_by: str,
        usage: str | None = None,
        horizon=datetime.max,
    ) -> dict | None:
        flights = [
            row
            for row in self.flights_of[airliner_id]
            if not row[ARRIVED] and row[DEPARTURE] <= horizon
        ]
        flights = [row for row in flights if not usage or self.airstrip_for(row, usage)]
        return max(
            flights,
            key=lambda flight: (flight[order_by], flight["flight_id"]),
            default=None,
        )

    def apply_rules(self, position: dict, lookahead: timedelta | None = None) -> tuple:
        """Apply the takeoff and landing rules to a position and return (status, event, updated flight ID)."""
        airliner_id = position["airliner_id"]
        time = position["time"]
        status = position["status"]
        horizon = datetime.max if lookahead is None else time + lookahead
        flight = self.last_open(airliner_id, DEPARTURE, None, horizon)
        strip = flight and self.airstrip_for(flight, "landing")
        if strip and distance(position, self.airport[strip["airport_id"]]) <= 20:
            status = "ready_to_land"
        if (
            status == "ready_for_takeoff"
            and position["velocity"] > 400
            and position["altitude"] is not None
        ):
            flight = self.last_open(airliner_id, DEPARTURE, "takeoff", horizon)
            strip = flight and self.airstrip_for(flight, "takeoff")
            if (
                flight
                and position["altitude"] - self.airport[strip["airport_id"]]["altitude"]
                >= 100
            ):
                return (
                    "in_flight",
                    "takeoff",
                    self._stamp(flight, DEPARTED, time, strip),
                )
        elif status == "ready_to_land" and position["velocity"] < 10:
            flight = self.last_open(airliner_id, ARRIVAL, "landing", horizon)
            if flight and not (flight[DEPARTED] and flight[DEPARTED] < time):
                return None, "rejected", None
            strip = flight and self.airstrip_for(flight, "landing")
            return (
                WAITING,
                "landing",
                flight and self._stamp(flight, ARRIVED, time, strip),
            )
        return status, None, None

    @staticmethod
    def _stamp(flight: dict, column: str, time: datetime, strip: dict) -> int:
        flight[column] = time
        if strip["current_status"] == "not_free":
            strip["current_status"] = "free"
        return flight["flight_id"]

    def replay(
        self, drop_late: bool = False, lookahead: timedelta | None = None
    ) -> list[tuple]:
        positions = kept(self.tables["airliner_position"], drop_late)
        return [
            (row["airliner_id"], row["time"], *self.apply_rules(row, lookahead))
            for row in positions
        ]

    def actual_times(self) -> set[tuple]:
        return {
            (flight_id, flight[DEPARTED], flight[ARRIVED])
            for flight_id, flight in self.flight.items()
        }

    def load_of(self, employee_id: int) -> int:
        return sum(
            flight_id in self.flight and not self.flight[flight_id][DEPARTED]
            for flight_id in self.crews[employee_id]
        )

    def assign_controller(self, request: dict) -> dict:
        flight = self.last_open(request["airliner_id"], ARRIVAL)
        if not flight:
            return {"outcome": "no_active_flight"}
        response = {"flight_id": flight["flight_id"]}
        controllers = [
            row
            for row in self._at(self.employee, request)
            if row["title"] == "flight_controller"
        ]
        if not controllers:
            return response | {"outcome": "no_controller"}
        _, controller_id = min(
            (self.load_of(row["employee_id"]), row["employee_id"])
            for row in controllers
        )
        if flight["flight_id"] in self.crews[controller_id]:
            return response | {"outcome": "duplicate"}
        self.crews[controller_id].add(flight["flight_id"])
        return response | {"outcome": "assigned", "employee_id": controller_id}

    @staticmethod
    def _at(table: dict, request: dict) -> list[dict]:
        return [
            row
            for row in table.values()
            if row["airport_id"] == request["airport_id"] is not None
        ]

    def assign_landing(self, request: dict) -> dict:
        def compute_airstrip_loads(arriving_flight: dict) -> Counter:
            return Counter(
                strip_id
                for flight_id, flight in self.flight.items()
                if any(
                    abs(flight[column] - arriving_flight[ARRIVAL]) <= HALF_HOUR
                    for column in (DEPARTURE, ARRIVAL)
                )
                for strip_id in self.links[flight_id]
            )

        return self._assign_airstrip(request, "landing", compute_airstrip_loads)

    def assign_takeoff(self, request: dict) -> dict:
        def compute_queue_lengths(_: dict) -> Counter:
            lengths = Counter()
            for airliner_id, (_, status) in self.live_status.items():
                order_by, usage = {
                    "ready_for_takeoff": (DEPARTURE, "takeoff"),
                    "ready_to_land": (ARRIVAL, "landing"),
                }.get(status, (None, None))
                if usage and (flight := self.last_open(airliner_id, order_by, usage)):
                    lengths[self.airstrip_for(flight, usage)["airstrip_id"]] += 1
            return lengths

        return self._assign_airstrip(request, "takeoff", compute_queue_lengths)

    def _assign_airstrip(self, request: dict, usage: str, compute_loads) -> dict:
        linked_strips = self.links[request["flight_id"]]
        if usage in linked_strips.values():
            return {"outcome": "already_assigned"}
        if request["flight_id"] not in self.flight:
            return {"outcome": "flight_not_found"}
        loads = compute_loads(self.flight[request["flight_id"]])
        candidates = [
            (loads[row["airstrip_id"]], row["airstrip_id"])
            for row in self._at(self.airstrip, request)
        ]
        if not candidates:
            return {"outcome": "no_airstrip"}
        if min(candidates)[1] in linked_strips:
            return {"outcome": "duplicate"}
        linked_strips[min(candidates)[1]] = usage
        return {"outcome": "assigned", "airstrip_id": min(candidates)[1]}

    def set_departure(self, request: dict) -> dict:
        if not (flight := self.flight.get(request["flight_id"])):
            return {"outcome": "flight_not_found"}
        updated = flight | {
            DEPARTED if request["kind"] == "set_departure" else ARRIVED: request[
                "event_time"
            ]
        }
        if updated[ARRIVED] and not (
            updated[DEPARTED] and updated[DEPARTED] < updated[ARRIVED]
        ):
            return {"outcome": "refused"}
        flight.update(updated)
        return {"outcome": "updated"}

    set_arrival = set_departure

    def set_airstrip_status(self, request: dict) -> dict:
        if request["airstrip_id"] not in self.airstrip or request["new_state"] not in (
            "free",
            "not_free",
        ):
            return {"outcome": "ignored"}
        self.airstrip[request["airstrip_id"]]["current_status"] = request["new_state"]
        return {"outcome": "updated"}

    def plan_route(self, _: dict) -> dict:
        return {"outcome": "recorded"}

    def position_report(self, report: dict) -> dict:
        key = airliner_id, time = report["airliner_id"], report["time"]
        if violation := broken_rule(report) or (
            airliner_id not in self.airliner and "reference"
        ):
            return {"outcome": violation}
        if key in self.claimed:
            return {"outcome": "duplicate"}
        self.claimed.add(key)
        if (
            airliner_id in self.last_report
            and time < self.last_report[airliner_id]["time"]
        ):
            self.positions[key] = report["status"], report["latitude"]
            return {"outcome": "stored"}
        self.last_report[airliner_id] = report
        status, event, flight_id = self.apply_rules(report)
        if status:
            self._store_live(airliner_id, time, status)
        return {"outcome": event or "stored", "flight_id": flight_id}

    def inspection(self, request: dict) -> dict:
        key = airliner_id, time = request["airliner_id"], request["event_time"]
        statuses = {
            "started": "to_be_checked_by_a_mechanic",
            "passed": "ready_for_takeoff",
            "failed": "faulty",
        }
        if None in key or request["new_state"] not in statuses:
            return {"outcome": "invalid"}
        if airliner_id not in self.last_report:
            return {"outcome": "no_position"}
        if key in self.claimed:
            return {"outcome": "duplicate"}
        self.claimed.add(key)
        self._store_live(airliner_id, time, statuses[request["new_state"]])
        return {"outcome": "appended"}

    def _store_live(self, airliner_id: int, time: datetime, status: str) -> None:
        self.positions[airliner_id, time] = (
            status,
            self.last_report[airliner_id]["latitude"],
        )
        self.live_status[airliner_id] = max(
            (time, status), self.live_status.get(airliner_id, (time, status))
        )

    def delete(self, table: str, key: int) -> dict:
        if key not in getattr(self, table):
            return {"outcome": "not_found"}
        airport_airliner_ids = [
            row["airliner_id"] for row in self._at(self.airliner, {"airport_id": key})
        ]
        airliner_ids = {"airport": airport_airliner_ids, "airliner": [key]}.get(
            table, []
        )
        dependent_flight_ids = {
            row["flight_id"]
            for airliner_id in airliner_ids
            for row in self.flights_of[airliner_id]
        }
        flight_ids = {key} if table == "flight" else dependent_flight_ids
        if any(flight_ids & assigned for assigned in self.crews.values()) or (
            table == "employee" and self.crews[key]
        ):
            return {"outcome": "refused"}
        for row_id in flight_ids:
            flight = self.flight.pop(row_id)
            self.flights_of[flight["airliner_id"]].remove(flight)
            self.links.pop(row_id, None)
        for row_id in airliner_ids:
            for state in (self.airliner, self.last_report, self.live_status):
                state.pop(row_id, None)
            self.positions = {
                position_key: row
                for position_key, row in self.positions.items()
                if position_key[0] != row_id
            }
        if table == "airport":
            for employee in self._at(self.employee, {"airport_id": key}):
                employee["airport_id"] = None
            for strip in self._at(self.airstrip, {"airport_id": key}):
                del self.airstrip[strip["airstrip_id"]]
                for linked_strips in self.links.values():
                    linked_strips.pop(strip["airstrip_id"], None)
        getattr(self, table).pop(key, None)
        return {"outcome": "deleted"}

    def run_log(self) -> list[tuple]:
        """Process events in arrival order and return (kind, ID, arrival, outcome, flight, employee, airstrip) rows."""
        events = {
            (row["received_at"], 0, row["report_id"]): row
            for row in self.tables["airliner_position"]
        }
        events |= {
            (row["requested_at"], 1, row["request_id"]): row
            for row in self.tables["service_request"]
        }
        results = []
        columns = ("outcome", "flight_id", "employee_id", "airstrip_id")
        for (received_at, _, event_id), row in sorted(events.items()):
            kind = row.get("kind", "position_report")
            if kind.startswith("delete_"):
                response = self.delete(
                    table := kind.removeprefix("delete_"), row[f"{table}_id"]
                )
            elif (
                kind in ("assign_landing", "assign_takeoff")
                and row["flight_id"] not in self.flight
            ):
                response = {"outcome": "flight_not_found"}
            else:
                response = (
                    getattr(self, kind)(row)
                    if hasattr(self, kind)
                    else {"outcome": "unknown_kind"}
                )
            output_row = row | {
                name: value for name, value in response.items() if value is not None
            }
            results.append((kind, event_id, received_at, *map(output_row.get, columns)))
        return results

    def rows(self, table: str) -> list[tuple]:
        if table == "flight_airstrip":
            return [
                (strip_id, flight_id, usage)
                for flight_id, strips in self.links.items()
                for strip_id, usage in strips.items()
            ]
        if table == "flight_employee":
            return [
                (employee_id, flight_id)
                for employee_id, flight_ids in self.crews.items()
                for flight_id in flight_ids
            ]
        return [tuple(row.values()) for row in getattr(self, table).values()]


CONVERSION_FAILED = object()

# Rounding step, minimum and maximum for the data type of each numeric position column.
_NUMBER_TYPES = {
    "altitude": ("1", -32768, 32767),
    "latitude": ("0.000001", Decimal("-99.999999"), Decimal("99.999999")),
    "longitude": ("0.000001", Decimal("-999.999999"), Decimal("999.999999")),
    "velocity": ("0.01", Decimal("-9999.99"), Decimal("9999.99")),
}


def convert_bundle_value(column: str, text: str | None) -> object:
    """Cast a bundle string to the column's type, returning ``CONVERSION_FAILED`` if it is invalid."""
    if text is None or column == "status":
        return text
    if column in _NUMBER_TYPES:
        if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text.strip(" "), re.ASCII):
            return CONVERSION_FAILED
        step, min_value, max_value = _NUMBER_TYPES[column]
        value = Decimal(text).quantize(
            Decimal(step), ROUND_HALF_UP, Context(prec=len(text) + 10)
        )
        return value if min_value <= value <= max_value else CONVERSION_FAILED
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII):
        return CONVERSION_FAILED
    try:
        return datetime.strptime(
            text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
        )
    except ValueError:
        return CONVERSION_FAILED


def convert_bundle_positions(bundle: dict) -> list[dict]:
    columns = ("altitude", "latitude", "longitude", "time", "velocity", "status")
    return [
        {name: convert_bundle_value(name, (item or {}).get(name)) for name in columns}
        for item in bundle["positions"] or []
    ]


def load_bundles(tables: dict[str, list[dict]]) -> list[tuple]:
    """Return each bundle's ID, rejection reason, flight ID, and sold and unsold ticket counts."""
    airline = AirlineReferenceModel(tables)
    existing_keys = {row["passport_number"] for row in tables["passenger"]}
    existing_keys |= {
        (row["airliner_id"], row["time"]) for row in kept(tables["airliner_position"])
    }
    flight_id = max(airline.flight, default=0)
    results = []
    for bundle in deduplicate_and_sort_by_id(tables["flight_bundle"], "bundle_id"):
        times = {
            name: convert_bundle_value(name, bundle[name]) for name in FLIGHT_TIMES
        }
        positions = [
            row | {"airliner_id": bundle["airliner_id"]}
            for row in convert_bundle_positions(bundle)
        ]
        passengers = [
            passenger or defaultdict(lambda: None)
            for passenger in bundle["passengers"] or []
        ]
        strip_ids = [bundle["takeoff_airstrip_id"], bundle["landing_airstrip_id"]]
        crew_ids = [bundle[role] for role in BUNDLE_CREW]
        new_keys = [passenger["passport_number"] for passenger in passengers]
        new_keys += [(row["airliner_id"], row["time"]) for row in positions]
        required_values = [
            bundle["airliner_id"],
            times[DEPARTURE],
            times[ARRIVAL],
            *strip_ids,
            *crew_ids,
        ]
        required_values += [
            passenger[name]
            for passenger in passengers
            for name in PASSENGER_DETAILS
            if name != "patronymic"
        ]
        foreign_keys = [
            ([bundle["airliner_id"]], airline.airliner),
            (strip_ids, airline.airstrip),
            (crew_ids, airline.employee),
        ]
        if any(CONVERSION_FAILED in row.values() for row in [times, *positions]):
            reason = "bad_value"
        elif (
            None in required_values
            or any(map(broken_rule, positions))
            or any(len(passenger["passport_number"]) > 20 for passenger in passengers)
            or (
                times[ARRIVED]
                and not (times[DEPARTED] and times[DEPARTED] < times[ARRIVED])
            )
        ):
            reason = "row_rule"
        elif any(set(ids) - set(table) for ids, table in foreign_keys):
            reason = "reference"
        elif any(
            len(set(values)) < len(values) for values in (strip_ids, crew_ids, new_keys)
        ) or existing_keys.intersection(new_keys):
            reason = "duplicate"
        else:
            existing_keys.update(new_keys)
            flight_id += 1
            unsold_tickets = max(0, (bundle["tickets_num"] or 0) - len(passengers))
            results.append(
                (bundle["bundle_id"], None, flight_id, len(passengers), unsold_tickets)
            )
            continue
        results.append((bundle["bundle_id"], reason, None, None, None))
    return results

"""Schemas for the airline's tables: columns, primary keys, allowed values and foreign keys."""

from dataclasses import dataclass

READY_FOR_TAKEOFF = "ready_for_takeoff"
IN_FLIGHT = "in_flight"
READY_TO_LAND = "ready_to_land"
WAITING = "waiting_to_be_checked_by_a_mechanic"
UNDER_CHECK = "to_be_checked_by_a_mechanic"
FAULTY = "faulty"

# Airliner statuses in normal lifecycle order.
AIRLINER_STATUSES = (
    READY_FOR_TAKEOFF,
    IN_FLIGHT,
    READY_TO_LAND,
    WAITING,
    UNDER_CHECK,
    FAULTY,
)
AIRBORNE_STATUSES = (IN_FLIGHT, READY_TO_LAND)
MAINTENANCE_STATUSES = (WAITING, UNDER_CHECK, FAULTY)

FREE, NOT_FREE = AIRSTRIP_STATUSES = ("free", "not_free")
TAKEOFF, LANDING = USAGE_TYPES = ("takeoff", "landing")
PILOT, CONTROLLER, MECHANIC = JOB_TITLES = ("pilot", "flight_controller", "mechanic")

# The only optional source table. If it is missing, job titles default to JOB_TITLES.
TITLE_TABLE = "employees_position"
TITLE_COLUMNS = {"title": "string", "work_responsibilities_list": "array<string>"}

FIRST_TICKET_NUMBER = 100_000_000

ID_TYPE = "bigint"
TIMESTAMP_TYPE = "timestamp_ntz"
LATITUDE_TYPE = "decimal(8,6)"
LONGITUDE_TYPE = "decimal(9,6)"


@dataclass(frozen=True)
class TableSchema:
    """A table's columns with their SQL types, its primary key and its required (non-null) columns."""

    columns: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _array_of_structs(**fields: str) -> str:
    return f"array<struct<{to_ddl(fields)}>>"


_COORDINATE_COLUMNS = {"latitude": LATITUDE_TYPE, "longitude": LONGITUDE_TYPE}
_PERSON_NAME_COLUMNS = {
    "lastname": "string",
    "firstname": "string",
    "patronymic": "string",
}

SCHEDULED_TIMES = ("scheduled_departure_time", "scheduled_arrival_time")
ACTUAL_TIMES = ("actual_departure_time", "actual_arrival_time")
FLIGHT_TIMES = SCHEDULED_TIMES + ACTUAL_TIMES
PASSENGER_DETAILS = (*_PERSON_NAME_COLUMNS, "passport_number", "citizenship")
BUNDLE_CREW = (
    "first_pilot_id",
    "second_pilot_id",
    "departure_controller_id",
    "arrival_controller_id",
)
BUNDLE_POSITION_FIELDS = (
    "altitude",
    "latitude",
    "longitude",
    "time",
    "velocity",
    "status",
)

# Parent tables precede their children. The last three are inbound feeds, which may contain duplicate rows.
TABLES = {
    "airport": TableSchema(
        dict(
            airport_id=ID_TYPE,
            **_COORDINATE_COLUMNS,
            altitude="smallint",
            airspace_radius="int",
            city="string",
            country="string",
            name="string",
            hangars=_array_of_structs(
                hangar_id=ID_TYPE,
                **_COORDINATE_COLUMNS,
                width="double",
                length="double",
                height="double",
            ),
        ),
        key=("airport_id",),
        required=("latitude", "longitude", "altitude", "city", "country"),
    ),
    "airstrip": TableSchema(
        dict(
            airstrip_id=ID_TYPE,
            airport_id=ID_TYPE,
            current_status="string",
            **_COORDINATE_COLUMNS,
            length="double",
            direction="double",
        ),
        key=("airstrip_id",),
        required=("airport_id", "current_status", "latitude", "longitude"),
    ),
    "airliner": TableSchema(
        dict(
            airliner_id=ID_TYPE,
            airport_id=ID_TYPE,
            length="double",
            width="double",
            height="double",
            model="string",
        ),
        key=("airliner_id",),
        required=("airport_id",),
    ),
    "employee": TableSchema(
        dict(
            employee_id=ID_TYPE,
            airport_id=ID_TYPE,
            title="string",
            **_PERSON_NAME_COLUMNS,
            age="smallint",
        ),
        key=("employee_id",),
        required=("title", "lastname", "firstname", "age"),
    ),
    "passenger": TableSchema(
        dict(passenger_id=ID_TYPE, **dict.fromkeys(PASSENGER_DETAILS, "string")),
        key=("passenger_id",),
        required=("lastname", "firstname", "passport_number", "citizenship"),
    ),
    "flight": TableSchema(
        dict(
            flight_id=ID_TYPE,
            airliner_id=ID_TYPE,
            **dict.fromkeys(FLIGHT_TIMES, TIMESTAMP_TYPE),
        ),
        key=("flight_id",),
        required=("airliner_id", *SCHEDULED_TIMES),
    ),
    "flight_airstrip": TableSchema(
        dict(airstrip_id=ID_TYPE, flight_id=ID_TYPE, usage_type="string"),
        key=("flight_id", "airstrip_id"),
    ),
    "flight_employee": TableSchema(
        dict(employee_id=ID_TYPE, flight_id=ID_TYPE), key=("flight_id", "employee_id")
    ),
    "flight_ticket": TableSchema(
        dict(ticket_number=ID_TYPE, flight_id=ID_TYPE, passenger_id=ID_TYPE),
        key=("ticket_number",),
        required=("flight_id",),
    ),
    "airliner_position": TableSchema(
        dict(
            report_id=ID_TYPE,
            airliner_id=ID_TYPE,
            altitude="smallint",
            **_COORDINATE_COLUMNS,
            time=TIMESTAMP_TYPE,
            direction="double",
            pitch="double",
            velocity="decimal(6,2)",
            status="string",
            received_at=TIMESTAMP_TYPE,
        ),
        key=("report_id",),
        required=(
            "airliner_id",
            "latitude",
            "longitude",
            "time",
            "velocity",
            "status",
            "received_at",
        ),
    ),
    "flight_bundle": TableSchema(
        dict(
            bundle_id=ID_TYPE,
            airliner_id=ID_TYPE,
            **dict.fromkeys(FLIGHT_TIMES, "string"),
            takeoff_airstrip_id=ID_TYPE,
            landing_airstrip_id=ID_TYPE,
            **dict.fromkeys(BUNDLE_CREW, ID_TYPE),
            tickets_num="int",
            positions=_array_of_structs(
                **dict.fromkeys(BUNDLE_POSITION_FIELDS, "string")
            ),
            passengers=_array_of_structs(**dict.fromkeys(PASSENGER_DETAILS, "string")),
        ),
        key=("bundle_id",),
        required=(
            "airliner_id",
            *SCHEDULED_TIMES,
            "takeoff_airstrip_id",
            "landing_airstrip_id",
            *BUNDLE_CREW,
        ),
    ),
    "service_request": TableSchema(
        dict(
            request_id=ID_TYPE,
            requested_at=TIMESTAMP_TYPE,
            kind="string",
            airliner_id=ID_TYPE,
            flight_id=ID_TYPE,
            airport_id=ID_TYPE,
            airstrip_id=ID_TYPE,
            employee_id=ID_TYPE,
            passenger_id=ID_TYPE,
            event_time=TIMESTAMP_TYPE,
            new_state="string",
            departure_airport_name="string",
            arrival_airport_name="string",
            number_of_days="int",
            flights_per_day="int",
        ),
        key=("request_id",),
        required=("requested_at", "kind"),
    ),
}

# Tables subject to schema constraints, parents first.
CONSTRAINED_TABLES = tuple(
    name for name in TABLES if name not in ("flight_bundle", "service_request")
)

# Unique constraints other than the primary key.
UNIQUE_COLUMNS = {
    "passenger": ("passport_number",),
    "airliner_position": ("airliner_id", "time"),
}

CASCADE = "cascade"
SET_NULL = "set_null"
RESTRICT = "restrict"


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from a child table to a parent table, with its ON DELETE action."""

    child: str
    parent: str
    on_delete: str

    @property
    def column(self) -> str:
        """The foreign key column, which has the same name in both tables."""
        return TABLES[self.parent].key[0]


FOREIGN_KEYS = (
    ForeignKey("airstrip", "airport", CASCADE),
    ForeignKey("airliner", "airport", CASCADE),
    ForeignKey("employee", "airport", SET_NULL),
    ForeignKey("flight", "airliner", CASCADE),
    ForeignKey("flight_airstrip", "airstrip", CASCADE),
    ForeignKey("flight_airstrip", "flight", CASCADE),
    ForeignKey("flight_employee", "employee", RESTRICT),
    ForeignKey("flight_employee", "flight", RESTRICT),
    ForeignKey("flight_ticket", "flight", CASCADE),
    ForeignKey("flight_ticket", "passenger", SET_NULL),
    ForeignKey("airliner_position", "airliner", CASCADE),
)


def get_foreign_keys(child: str, on_delete: str | None = None) -> list[ForeignKey]:
    """Return the foreign keys defined on ``child``, optionally filtered by ON DELETE action."""
    return [
        fk
        for fk in FOREIGN_KEYS
        if fk.child == child and on_delete in (None, fk.on_delete)
    ]

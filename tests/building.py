"""Writing and reading small tables. All rows in the tests, names and passport numbers included, are made up."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schema import BUNDLE_POSITION_FIELDS, PASSENGER_DETAILS, TABLES

# Two hours before summer time begins in the test session's zone.
START = datetime(2025, 3, 30)

_PRIMITIVE_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,6)": pa.decimal128(8, 6),
    "decimal(9,6)": pa.decimal128(9, 6),
    "decimal(6,2)": pa.decimal128(6, 2),
}
_LIST_FIELDS = {
    "hangars": [
        ("hangar_id", pa.int64()),
        ("latitude", pa.decimal128(8, 6)),
        ("longitude", pa.decimal128(9, 6)),
    ]
    + [(side, pa.float64()) for side in ("width", "length", "height")],
    "positions": [(name, pa.string()) for name in BUNDLE_POSITION_FIELDS],
    "passengers": [(name, pa.string()) for name in PASSENGER_DETAILS],
}
_DEFAULTS = {
    "airport": dict(latitude=0, longitude=0, altitude=0, city="Town", country="Land"),
    "airstrip": dict(current_status="free", latitude=0, longitude=0),
    "employee": dict(lastname="Last", firstname="First", age=40),
    "passenger": dict(lastname="Last", firstname="First", citizenship="Land"),
}


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def flight(
    flight_id, airliner_id, departure, arrival, departed=None, arrived=None
) -> dict:
    times = map(at, (departure, arrival, departed, arrived))
    return dict(zip(TABLES["flight"].columns, [flight_id, airliner_id, *times]))


def link(flight_id, airstrip_id, usage_type) -> dict:
    return dict(flight_id=flight_id, airstrip_id=airstrip_id, usage_type=usage_type)


def make_reports(*rows: tuple) -> list[dict]:
    """Position reports that arrive in this order, from (airliner, minute, (lat, lon), altitude, velocity, status)."""
    return [
        dict(
            report_id=number,
            airliner_id=airliner_id,
            time=at(minute),
            latitude=place[0],
            longitude=place[1],
            altitude=altitude,
            velocity=velocity,
            status=status,
            received_at=at(max(row[1] for row in rows[:number])),
        )
        for number, (
            airliner_id,
            minute,
            place,
            altitude,
            velocity,
            status,
        ) in enumerate(rows, 1)
    ]


def make_requests(*rows: dict) -> list[dict]:
    """Service requests that arrive in this order."""
    return [
        dict(request_id=number, requested_at=at(number)) | row
        for number, row in enumerate(rows, 1)
    ]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    schema = pa.schema(
        (
            column,
            _PRIMITIVE_TYPES.get(kind) or pa.list_(pa.struct(_LIST_FIELDS[column])),
        )
        for column, kind in TABLES[name].columns.items()
    )

    def typed(column: str, value: object) -> object:
        kind = schema.field(column).type
        return (
            round(Decimal(value), kind.scale)
            if value is not None and pa.types.is_decimal(kind)
            else value
        )

    filled = (_DEFAULTS.get(name, {}) | row for row in rows)
    records = [
        {column: typed(column, value) for column, value in row.items()}
        for row in filled
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write all tables, those not given as empty ones."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }

"""Shared flight queries: routes, assigned resources and each airliner's active flight."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.positions import get_reference_time
from skyledger.schema import LANDING, TAKEOFF
from skyledger.sources.database import Database

IS_OPEN = "actual_arrival_time IS NULL"
IS_PENDING = "actual_departure_time IS NULL"
IS_COMPLETED = "actual_arrival_time > actual_departure_time"
HAS_BOTH_ENDS = "origin_id IS NOT NULL AND destination_id IS NOT NULL"

ENDPOINT_BY_USAGE = {TAKEOFF: "origin", LANDING: "destination"}

BY_DEPARTURE = "struct(scheduled_departure_time, flight_id)"
BY_ARRIVAL = "struct(scheduled_arrival_time, flight_id)"


def get_flight_endpoints(db: Database) -> DataFrame:
    """Return one row per linked flight with the airstrip, airport id, coordinates and altitude of each endpoint.

    If several links share a usage type, use the lowest airstrip id whose airstrip and airport both exist.
    """
    flight_airstrips = db.flight_airstrip.join(
        db.airstrip.select("airstrip_id", "airport_id"), "airstrip_id"
    ).join(
        db.airport.select("airport_id", "latitude", "longitude", "altitude"),
        "airport_id",
    )
    agg_exprs = []
    for usage, endpoint in ENDPOINT_BY_USAGE.items():
        airstrip_expr = f"IF(usage_type = '{usage}', airstrip_id, NULL)"
        agg_exprs += [
            f"min({airstrip_expr}) AS {usage}_airstrip_id",
            f"min_by(airport_id, {airstrip_expr}) AS {endpoint}_id",
        ]
        agg_exprs += [
            f"min_by({name}, {airstrip_expr}) AS {endpoint}_{name}"
            for name in ("latitude", "longitude", "altitude")
        ]
    return flight_airstrips.groupBy("flight_id").agg(*map(F.expr, agg_exprs))


def get_flights_with_routes(db: Database) -> DataFrame:
    """Return all flights with the columns of ``get_flight_endpoints``, null where an endpoint is missing."""
    return db.flight.join(get_flight_endpoints(db), "flight_id", "left")


def get_active_flights(db: Database) -> DataFrame:
    """Return the flight that each procedure and status rule uses, for each airliner with open flights.

    Positions have no flight id, so every rule uses the latest open flight, but the ordering differs. Controllers
    order by arrival. The approach rule orders by departure and does not apply if that flight has no destination.
    The takeoff rule (by departure) and the landing rule (by arrival) skip flights missing the relevant endpoint.
    """
    takeoff_order = f"IF(origin_id IS NULL, NULL, {BY_DEPARTURE})"
    landing_order = f"IF(destination_id IS NULL, NULL, {BY_ARRIVAL})"
    agg_exprs = [
        "count(*) AS open_flights",
        f"count_if({IS_PENDING}) AS pending_flights",
        f"max_by(flight_id, {BY_ARRIVAL}) AS controller_flight_id",
        f"max_by(flight_id, {BY_DEPARTURE}) AS approach_flight_id",
        f"max_by(double(destination_latitude), {BY_DEPARTURE}) AS approach_latitude",
        f"max_by(double(destination_longitude), {BY_DEPARTURE}) AS approach_longitude",
        f"max_by(flight_id, {takeoff_order}) AS takeoff_flight_id",
        f"max_by(takeoff_airstrip_id, {takeoff_order}) AS takeoff_airstrip_id",
        f"max_by(origin_altitude, {takeoff_order}) AS origin_altitude",
        f"max_by(flight_id, {landing_order}) AS landing_flight_id",
        f"max_by(landing_airstrip_id, {landing_order}) AS landing_airstrip_id",
        f"max_by(actual_departure_time, {landing_order}) AS landing_departure_time",
    ]
    return (
        get_flights_with_routes(db)
        .where(IS_OPEN)
        .groupBy("airliner_id")
        .agg(*map(F.expr, agg_exprs))
    )


def get_recent_flights(
    db: Database, period: str, as_of: str | None = None
) -> DataFrame:
    """Return flights scheduled to depart in the ``period`` (e.g. "1 month") up to the reference time, inclusive."""
    reference_time: Column = get_reference_time(db, as_of)
    return db.flight.where(
        F.col("scheduled_departure_time").between(
            reference_time - F.expr(f"INTERVAL {period}"), reference_time
        )
    )


def count_tickets(tickets: DataFrame) -> DataFrame:
    """Count each flight's total ``tickets`` and ``sold`` tickets (those with a passenger)."""
    return tickets.groupBy("flight_id").agg(
        F.count("*").alias("tickets"), F.count("passenger_id").alias("sold")
    )


def get_employees_by_title(db: Database, title: str) -> DataFrame:
    """Return the employees whose job title matches ``title`` exactly."""
    return db.employee.where(F.col("title") == title)


def get_flight_resources(db: Database, flights: DataFrame, title: str) -> DataFrame:
    """Return one row per flight and resource: its airliner and each crew member with the given title.

    The added columns are ``resource_type``, which is "airliner" or the title, and ``resource_id``.
    """
    crew = db.flight_employee.join(
        get_employees_by_title(db, title), "employee_id", "left_semi"
    ).join(flights, "flight_id")
    return flights.selectExpr(
        "'airliner' AS resource_type", "airliner_id AS resource_id", "*"
    ).unionByName(
        crew.selectExpr(
            f"'{title}' AS resource_type",
            "employee_id AS resource_id",
            *flights.columns,
        )
    )

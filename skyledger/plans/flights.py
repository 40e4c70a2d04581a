"""Views of the flight table: the flight board, crews, open flights, milestones and scheduling conflicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_sql, point_from_prefix
from skyledger.operators.flights import (
    ENDPOINT_BY_USAGE,
    HAS_BOTH_ENDS,
    IS_OPEN,
    IS_PENDING,
    get_flight_resources,
    get_active_flights,
    get_flights_with_routes,
)
from skyledger.operators.intervals import overlapping_pairs_sql
from skyledger.operators.joins import Lookup
from skyledger.operators.planning import PILOTS_PER_FLIGHT
from skyledger.operators.positions import get_deduplicated_positions
from skyledger.operators.requests import requests_of
from skyledger.operators.status_rules import TAKEOFF_HEIGHT
from skyledger.schema import (
    ACTUAL_TIMES,
    CONTROLLER,
    IN_FLIGHT,
    LANDING,
    PILOT,
    READY_FOR_TAKEOFF,
    READY_TO_LAND,
    WAITING,
)
from skyledger.sources.warehouse import Source, open_database


def flight_airports(spark: SparkSession, source: Source) -> DataFrame:
    """Return the flight board: each flight with its phase, airstrips, origin, destination and route distance."""
    db = open_database(spark, source)
    flights = get_flights_with_routes(db)
    endpoint_columns = []
    for usage, endpoint in ENDPOINT_BY_USAGE.items():
        airport_names = db.airport.selectExpr(
            f"airport_id AS {endpoint}_id", f"name AS {endpoint}_name"
        )
        flights = flights.join(airport_names, f"{endpoint}_id", "left")
        endpoint_columns += [
            f"{usage}_airstrip_id",
            f"{endpoint}_id",
            f"{endpoint}_name",
        ]
    return flights.selectExpr(
        "flight_id",
        f"CASE WHEN NOT {IS_OPEN} THEN 'arrived' WHEN NOT {IS_PENDING} THEN 'airborne' ELSE 'pending' END AS phase",
        *endpoint_columns,
        f"{distance_sql(point_from_prefix('origin_'), point_from_prefix('destination_'))} AS route_km",
    )


def flight_crew(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's pilots and controllers, and whether it has two pilots and a controller at each airport."""
    db = open_database(spark, source)
    agg_exprs = [
        f"collect_list(IF(title = '{PILOT}', employee_id, NULL)) AS pilots",
        f"collect_list(IF(title = '{CONTROLLER}', employee_id, NULL)) AS controllers",
        f"collect_set(IF(title = '{CONTROLLER}', airport_id, NULL)) AS towers",
        f"count_if((title IN ('{PILOT}', '{CONTROLLER}')) IS NOT TRUE) AS others",
    ]
    crew_members = db.flight_employee.distinct().join(
        db.employee, "employee_id", "left"
    )
    crews = crew_members.groupBy("flight_id").agg(*map(F.expr, agg_exprs))
    is_fully_crewed = f"""array_size(pilots) >= {PILOTS_PER_FLIGHT}
        AND array_contains(towers, origin_id) AND array_contains(towers, destination_id)"""
    return (
        get_flights_with_routes(db)
        .join(crews, "flight_id", "left")
        .selectExpr(
            "flight_id",
            "coalesce(sort_array(pilots), array()) AS pilot_ids",
            "coalesce(sort_array(controllers), array()) AS controller_ids",
            "coalesce(others, 0) AS other_links",
            f"({is_fully_crewed}) IS TRUE AS fully_crewed",
        )
    )


def active_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the open flight that each procedure and status rule selects per airliner, and whether they all match."""
    flight_id_columns = [
        f"{role}_flight_id" for role in ("controller", "approach", "takeoff", "landing")
    ]
    all_match = " AND ".join(
        f"{flight_id_columns[0]} = {column}" for column in flight_id_columns[1:]
    )
    return (
        get_active_flights(open_database(spark, source))
        .withColumn(
            "approach_flight_id",
            F.expr("IF(approach_latitude IS NULL, NULL, approach_flight_id)"),
        )
        .selectExpr(
            "airliner_id",
            "open_flights",
            "pending_flights",
            *flight_id_columns,
            f"({all_match}) IS TRUE AS agree",
        )
    )


def flights_without_landing_airstrip(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights with no landing airstrip assigned, along with the number of assignment requests for each."""
    db = open_database(spark, source)
    request_counts = (
        requests_of(db.service_request, "assign_landing").groupBy("flight_id").count()
    )
    return (
        db.flight.join(
            db.flight_airstrip.where(f"usage_type = '{LANDING}'"),
            "flight_id",
            "left_anti",
        )
        .join(request_counts, "flight_id", "left")
        .selectExpr(
            "flight_id",
            "airliner_id",
            "scheduled_arrival_time",
            f"{IS_OPEN} AS is_open",
            f"{IS_PENDING} AS is_pending",
            "coalesce(count, 0) AS requests",
        )
    )


def flight_milestones(
    spark: SparkSession, source: Source, approach_minutes: int = 20
) -> DataFrame:
    """Derive the four standard status rows for each flight from its times and airports."""
    milestones = [
        (
            READY_FOR_TAKEOFF,
            "scheduled_departure_time - INTERVAL 1 HOUR",
            "origin",
            "origin_altitude",
        ),
        (
            IN_FLIGHT,
            "actual_departure_time",
            "origin",
            f"origin_altitude + {TAKEOFF_HEIGHT}",
        ),
        (
            READY_TO_LAND,
            f"scheduled_arrival_time - INTERVAL {approach_minutes} MINUTES",
            "destination",
            "NULL",
        ),
        (WAITING, "actual_arrival_time", "destination", "destination_altitude"),
    ]
    struct_exprs = (
        f"""struct('{status}' AS status, airliner_id, {time} AS time, {endpoint}_id AS airport_id,
                   {endpoint}_latitude AS latitude, {endpoint}_longitude AS longitude, int({altitude}) AS altitude)"""
        for status, time, endpoint, altitude in milestones
    )
    flights = get_flights_with_routes(open_database(spark, source)).where(HAS_BOTH_ENDS)
    return flights.selectExpr(
        "flight_id", f"inline(array({', '.join(struct_exprs)}))"
    ).where("time IS NOT NULL")


def flight_state_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Join each airliner's positions to the times and airstrips of its latest flight, to audit the status rules."""
    db = open_database(spark, source)
    agg_exprs = (
        F.max_by(column, "flight_id").alias(column)
        for column in ("flight_id", *ACTUAL_TIMES)
    )
    latest_flights = (
        db.flight.groupBy("airliner_id")
        .agg(*agg_exprs)
        .join(db.airliner, "airliner_id", "left_semi")
        .join(db.flight_airstrip.drop("usage_type"), "flight_id")
        .join(
            db.airstrip.selectExpr("airstrip_id", "current_status AS airstrip_status"),
            "airstrip_id",
        )
    )
    positions = get_deduplicated_positions(db).selectExpr(
        "airliner_id", "time", "status AS airliner_status"
    )
    audit = Lookup(latest_flights, "airliner_id").attach(positions, "time", "inner")
    return audit.select(
        "airliner_id",
        "time",
        "airstrip_id",
        "flight_id",
        "airstrip_status",
        "airliner_status",
        *ACTUAL_TIMES,
    )


def daily_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return pilots and airliners with multiple flights on the same date, and the number of overlapping pairs."""
    db = open_database(spark, source)
    interval_expr = "struct(flight_id, scheduled_departure_time AS start, scheduled_arrival_time AS end)"
    group_keys = ["resource_type", "resource_id", "flight_date"]
    return (
        get_flight_resources(db, db.flight, PILOT)
        .selectExpr("*", "date(scheduled_departure_time) AS flight_date")
        .groupBy(group_keys)
        .agg(F.expr(f"collect_set({interval_expr}) AS spans"))
        .where("size(spans) > 1")
        .selectExpr(
            *group_keys,
            "sort_array(spans.flight_id) AS flight_ids",
            f"{overlapping_pairs_sql('spans')} AS overlapping_pairs",
        )
    )

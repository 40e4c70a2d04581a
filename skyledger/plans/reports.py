"""Management reports: busiest controllers, approaches, least-used airstrips, overdue inspections and ticket sales.

Reporting periods end at the anchor time by default. Passing ``as_of`` (e.g. "2025-03-31 18:00:00") overrides it and avoids reading positions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, point_from_prefix
from skyledger.functions.times import MINUTE, decimal_seconds_between
from skyledger.operators.airstrips import flight_counts
from skyledger.operators.flights import (
    ENDPOINT_BY_USAGE,
    HAS_BOTH_ENDS,
    IS_COMPLETED,
    get_flight_endpoints,
    get_recent_flights,
    get_flights_with_routes,
    get_employees_by_title,
    count_tickets,
)
from skyledger.operators.inspections import OVERDUE_HOURS
from skyledger.operators.joins import salted_join
from skyledger.operators.ordered import top_k
from skyledger.operators.positions import get_current_positions, get_current_status_runs
from skyledger.operators.status_rules import (
    APPROACH_COLUMNS,
    APPROACH_KM,
    stored_flights_lookup,
)
from skyledger.schema import CONTROLLER, IN_FLIGHT, WAITING
from skyledger.session import materialize, side_by_side
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Source, open_database

ON_TIME_MINUTES = 15


def busiest_controllers(
    spark: SparkSession,
    source: Source,
    k: int = 5,
    period: str = "1 month",
    as_of: str | None = None,
) -> DataFrame:
    """Return the top ``k`` controllers by flights scheduled to depart in the period, breaking ties by lowest id."""
    db = open_database(spark, source)
    assignments = db.flight_employee.join(
        get_recent_flights(db, period, as_of), "flight_id", "left_semi"
    )
    counts = assignments.groupBy("employee_id").agg(F.count("*").alias("flight_num"))
    top_controllers = top_k(
        counts.join(get_employees_by_title(db, CONTROLLER), "employee_id"),
        [F.desc("flight_num"), "employee_id"],
        k,
    )
    return top_controllers.select(
        "place", "employee_id", "lastname", "firstname", "patronymic", "flight_num"
    )


def approaching_airliners(
    spark: SparkSession, source: Source, km: float = APPROACH_KM
) -> DataFrame:
    """Return airliners that still report ``in_flight`` less than ``km`` from their latest flight's destination."""
    db = open_database(spark, source)
    with side_by_side(spark) as submit:
        lookup_future = submit(stored_flights_lookup, db, *APPROACH_COLUMNS)
        in_flight = get_current_positions(db, "latitude", "longitude").where(
            f"status = '{IN_FLIGHT}'"
        )
    return (
        lookup_future.result()
        .attach(in_flight, "time", "inner")
        .select(
            "airliner_id",
            "latitude",
            "longitude",
            distance_km(point_from_prefix(), point_from_prefix("approach_")).alias(
                "distance_km"
            ),
        )
        .where(f"distance_km < {km}")
    )


def least_used_airstrips(
    spark: SparkSession,
    source: Source,
    period: str = "7 days",
    as_of: str | None = None,
) -> DataFrame:
    """Return the airstrips tied for the fewest flights in the period, excluding unused airstrips."""
    db = open_database(spark, source)
    used_airstrips = materialize(
        flight_counts(db, get_recent_flights(db, period, as_of)).where("flight_num > 0")
    )
    min_flights = used_airstrips.agg(F.min("flight_num")).scalar()
    return used_airstrips.where(F.col("flight_num") == min_flights).orderBy(
        "airport_id", "airstrip_id"
    )


def least_used_airstrips_per_airport(
    spark: SparkSession,
    source: Source,
    period: str = "7 days",
    as_of: str | None = None,
) -> DataFrame:
    """Return each airport's least-used airstrips in the period, including unused ones, with its total flight count."""
    db = open_database(spark, source)
    window = Window.partitionBy("airport_id")
    airport_stats = {
        "airport_flight_num": F.sum("flight_num").over(window),
        "fewest": F.min("flight_num").over(window),
    }
    counts = flight_counts(db, get_recent_flights(db, period, as_of))
    return counts.withColumns(airport_stats).where("flight_num = fewest").drop("fewest")


def overdue_inspections(
    spark: SparkSession, source: Source, hours: int = OVERDUE_HOURS
) -> DataFrame:
    """Return airliners that have been waiting for a mechanic for more than ``hours``, with their preceding flight."""
    db = open_database(spark, source)
    overdue = get_current_status_runs(db, WAITING).where(
        f"start + INTERVAL {hours} HOURS < now"
    )
    arrival_sort_key = (
        "IF(actual_arrival_time <= start, struct(actual_arrival_time, flight_id), NULL)"
    )
    return (
        salted_join(db.flight, overdue, ["airliner_id"], "flight_id", "right")
        .groupBy("airliner_id", F.col("start").alias("status_fixation_time"))
        .agg(F.expr(f"max_by(flight_id, {arrival_sort_key}) AS flight_id"))
        .orderBy(F.desc("status_fixation_time"), "airliner_id")
    )


def top_selling_flights(
    spark: SparkSession,
    source: Source,
    k: int = 10,
    period: str | None = "1 month",
    as_of: str | None = None,
) -> DataFrame:
    """Return the period's top ``k`` flights by tickets sold, with both airports. ``period=None`` covers all flights."""
    db = open_database(spark, source)
    flights = get_recent_flights(db, period, as_of) if period else db.flight
    sales = count_tickets(db.flight_ticket).join(flights, "flight_id", "left_semi")
    top_flights = materialize(
        top_k(sales.select("flight_id", "sold"), [F.desc("sold"), "flight_id"], k)
    )
    overrides = Database.of(
        flight_airstrip=db.flight_airstrip.join(top_flights, "flight_id", "left_semi")
    )
    report = top_flights.join(get_flight_endpoints(db | overrides), "flight_id", "left")
    airport_columns = []
    for endpoint in ENDPOINT_BY_USAGE.values():
        airport_columns += [f"{endpoint}_name", f"{endpoint}_country"]
        airports = db.airport.select("airport_id", "name", "country").toDF(
            f"{endpoint}_id", *airport_columns[-2:]
        )
        report = report.join(airports, f"{endpoint}_id", "left")
    return (
        report.selectExpr("place", "flight_id", "sold AS sales_num", *airport_columns)
        .orderBy("place")
        .limit(k)
    )


def route_weekly_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate ticket sales and on-time performance by route and week. Weeks start on Monday."""
    db = open_database(spark, source)
    delay_seconds = F.when(
        F.expr(IS_COMPLETED),
        decimal_seconds_between("scheduled_arrival_time", "actual_arrival_time"),
    )
    measures = [
        "count(*) AS flights",
        "coalesce(sum(tickets), 0) AS tickets",
        "coalesce(sum(sold), 0) AS sold",
        "sum(sold) / sum(tickets) AS load_factor",
        "count(delay) AS completed",
        f"count_if(delay <= {ON_TIME_MINUTES * MINUTE}) AS on_time",
        f"try_divide(double(sum(delay)), count(delay)) / {MINUTE} AS mean_delay_minutes",
    ]
    return (
        get_flights_with_routes(db)
        .where(HAS_BOTH_ENDS)
        .join(count_tickets(db.flight_ticket), "flight_id", "left")
        .withColumn("delay", delay_seconds)
        .groupBy(
            "origin_id",
            "destination_id",
            F.expr("trunc(date(scheduled_departure_time), 'week') AS week_start"),
        )
        .agg(*map(F.expr, measures))
    )

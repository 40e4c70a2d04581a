"""Route network analysis: shortest paths, earliest arrivals, passenger connections and delay propagation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, point_from_prefix
from skyledger.functions.times import DAY
from skyledger.operators.flights import (
    HAS_BOTH_ENDS,
    IS_COMPLETED,
    get_flight_resources,
    get_flights_with_routes,
)
from skyledger.operators.graphs import find_shortest_paths, find_roots
from skyledger.operators.joins import Lookup, as_of_join, union_by_name
from skyledger.operators.ordered import slice_by_time, with_previous
from skyledger.schema import ACTUAL_TIMES, FLIGHT_TIMES, PILOT
from skyledger.session import materialize
from skyledger.sources.warehouse import Source, open_database

MIN_CONNECTION_TIME = "INTERVAL 30 MINUTES"
MAX_CONNECTION_TIME = "INTERVAL 6 HOURS"
LATE_DEPARTURE_THRESHOLD = "INTERVAL 15 MINUTES"
DELAY_PROPAGATION_WINDOW = "INTERVAL 60 MINUTES"

_ROUTE_KEY = ["origin_id", "destination_id"]


def route_fewest_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each connected airport pair with its minimum number of legs and the shortest distance for that number."""
    flights = get_flights_with_routes(open_database(spark, source)).where(
        "origin_id != destination_id"
    )
    leg_km = distance_km(
        point_from_prefix("origin_"), point_from_prefix("destination_")
    )
    routes = (
        flights.groupBy(_ROUTE_KEY)
        .agg(F.min(leg_km))
        .toDF("stop_id", "destination_id", "km")
    )
    route_lookup = Lookup(routes, "stop_id")

    def extend_paths(paths: DataFrame) -> DataFrame:
        extended = route_lookup.attach(
            paths.withColumnRenamed("destination_id", "stop_id"), "origin_id", "inner"
        )
        extended = extended.where("origin_id != destination_id")
        return extended.selectExpr(
            *_ROUTE_KEY, "legs + 1 AS legs", "shortest_km + km AS shortest_km"
        )

    direct = route_lookup.table.selectExpr(
        "stop_id AS origin_id", "destination_id", "1 AS legs", "km AS shortest_km"
    )
    return find_shortest_paths(
        direct, extend_paths, _ROUTE_KEY, ["legs", "shortest_km"]
    )


def earliest_arrival_from_hub(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest arrival at each airport reachable from the hub (the busiest airport), per departure date."""
    timetable = materialize(
        get_flights_with_routes(open_database(spark, source))
        .where(f"{HAS_BOTH_ENDS} AND scheduled_departure_time < scheduled_arrival_time")
        .groupBy(*_ROUTE_KEY, F.col("scheduled_departure_time").alias("departure"))
        .agg(
            F.min("scheduled_arrival_time").alias("arrival"),
            F.count("*").alias("flights"),
        )
        .selectExpr("*", "date(departure) AS day")
    )
    departure_counts = timetable.groupBy("origin_id").agg(
        F.sum("flights").alias("flights")
    )
    hub_id = F.lit(
        departure_counts.selectExpr(
            "min_by(origin_id, struct(-flights, origin_id))"
        ).first()[0]
    )
    candidate_legs = materialize(
        union_by_name([timetable, _get_best_later_arrivals(timetable)])
    )
    arrival_exprs = ["destination_id AS airport_id", "arrival AS earliest_arrival"]

    def extend_journeys(journeys: DataFrame) -> DataFrame:
        layovers = journeys.selectExpr(
            "start_date",
            "airport_id AS origin_id",
            f"earliest_arrival + {MIN_CONNECTION_TIME} AS ready",
        )
        next_legs = candidate_legs.join(
            layovers.selectExpr("*", "date(ready) AS day"), ["origin_id", "day"]
        )
        return next_legs.where("departure IS NULL OR departure >= ready").selectExpr(
            "start_date", *arrival_exprs
        )

    keys = ["start_date", "airport_id"]
    first_flights = timetable.where(F.col("origin_id") == hub_id).selectExpr(
        "day AS start_date", *arrival_exprs
    )
    direct = first_flights.groupBy(keys).agg(
        F.min("earliest_arrival").alias("earliest_arrival")
    )
    # Filter out the hub only after the search: returning to it makes its departures on later days reachable.
    return find_shortest_paths(
        direct, extend_journeys, keys, ["earliest_arrival"]
    ).where(F.col("airport_id") != hub_id)


def _get_best_later_arrivals(timetable: DataFrame) -> DataFrame:
    """For each route and possible layover day at its origin, return the earliest arrival when departing on a later day.

    These rows let onward flights be found with an equi-join on the day, regardless of layover length.
    """
    layover_days = timetable.selectExpr(
        "destination_id AS origin_id", f"date(arrival + {MIN_CONNECTION_TIME}) AS day"
    ).distinct()
    route_days = timetable.select(_ROUTE_KEY).distinct().join(layover_days, "origin_id")
    later_days_window = (
        Window.partitionBy(_ROUTE_KEY)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_arrivals = (
        union_by_name([timetable, route_days])
        .groupBy(*_ROUTE_KEY, "day")
        .agg(F.min("arrival").alias("arrival"))
    )
    return daily_arrivals.withColumn(
        "arrival", F.min("arrival").over(later_days_window)
    ).where("arrival IS NOT NULL")


def passenger_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Count passenger connections per airport and date, and how many were missed because of delays."""
    db = open_database(spark, source)
    flight_lookup = Lookup(
        get_flights_with_routes(db).select("flight_id", *_ROUTE_KEY, *FLIGHT_TIMES),
        "flight_id",
    )
    bookings = (
        db.flight_ticket.where("passenger_id IS NOT NULL")
        .select("passenger_id", "flight_id")
        .distinct()
    )
    legs = slice_by_time(
        flight_lookup.attach(bookings, "passenger_id", "inner"),
        "scheduled_departure_time",
        DAY,
    )
    inbound_columns = [
        "destination_id",
        "scheduled_arrival_time",
        "actual_arrival_time",
    ]
    return (
        with_previous(
            legs,
            ["passenger_id"],
            ["scheduled_departure_time", "flight_id"],
            inbound_columns,
        )
        .where(f"""previous.destination_id = origin_id AND scheduled_departure_time
                BETWEEN previous.scheduled_arrival_time + {MIN_CONNECTION_TIME}
                    AND previous.scheduled_arrival_time + {MAX_CONNECTION_TIME}""")
        .groupBy(
            F.expr("origin_id AS airport_id"),
            F.expr("date(scheduled_departure_time) AS connection_date"),
        )
        .agg(
            F.count("*").alias("connections"),
            F.expr(
                f"count_if(actual_departure_time < previous.actual_arrival_time + {MIN_CONNECTION_TIME}) AS missed"
            ),
        )
    )


def delay_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each late flight with the late flight that delayed its airliner or a pilot, and the root-cause flight."""
    db = open_database(spark, source)
    late_flights = db.flight.where(
        f"{IS_COMPLETED} AND actual_departure_time > scheduled_departure_time + {LATE_DEPARTURE_THRESHOLD}"
    )
    resource_key = ["resource_type", "resource_id"]
    assignments = materialize(
        get_flight_resources(db, late_flights, PILOT).select(
            *resource_key, "flight_id", *ACTUAL_TIMES
        )
    )
    departures = assignments.drop("actual_arrival_time")
    arrivals = assignments.selectExpr(
        *resource_key, "actual_arrival_time AS freed_at", "flight_id AS cause"
    )
    causes = materialize(
        as_of_join(
            departures, arrivals, resource_key, "actual_departure_time", "freed_at"
        )
        .where(f"actual_departure_time <= freed_at + {DELAY_PROPAGATION_WINDOW}")
        .groupBy("flight_id")
        .agg(F.expr("max_by(cause, struct(freed_at, cause)) AS cause_flight_id"))
    )
    return (
        late_flights.join(causes, "flight_id", "left")
        .join(
            find_roots(causes.toDF("node", "parent")).withColumnRenamed(
                "node", "flight_id"
            ),
            "flight_id",
            "left",
        )
        .selectExpr(
            "flight_id",
            "cause_flight_id",
            "coalesce(root, flight_id) AS root_flight_id",
            "coalesce(depth, 0) AS depth",
        )
    )

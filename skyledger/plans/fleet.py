"""Fleet reports: current positions, status history, and maintenance and hangar requirements."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import literal_list_sql
from skyledger.functions.times import (
    HOUR,
    ONE_MICROSECOND,
    decimal_seconds_between,
    seconds_between,
)
from skyledger.operators.flights import get_employees_by_title
from skyledger.operators.joins import as_of_join, salted_join
from skyledger.operators.positions import (
    get_reference_time,
    get_current_positions,
    get_deduplicated_positions,
    estimate_position_partitions,
    get_status_history,
    with_previous_position,
)
from skyledger.operators.sizing import deal_out
from skyledger.operators.spatial import with_nearest_airport
from skyledger.schema import (
    FAULTY,
    IN_FLIGHT,
    MAINTENANCE_STATUSES,
    MECHANIC,
    READY_FOR_TAKEOFF,
    READY_TO_LAND,
    UNDER_CHECK,
    WAITING,
)
from skyledger.session import materialize
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Source, open_database

# Status transitions in normal operation: the flight cycle, and the repair cycle after a failed check.
_EXPECTED_TRANSITIONS = (
    *pairwise(
        [
            READY_FOR_TAKEOFF,
            IN_FLIGHT,
            READY_TO_LAND,
            WAITING,
            UNDER_CHECK,
            READY_FOR_TAKEOFF,
        ]
    ),
    *pairwise([UNDER_CHECK, FAULTY, UNDER_CHECK]),
)
_NEEDS_MECHANIC = f"status IN {literal_list_sql(MAINTENANCE_STATUSES)}"


def current_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return every airliner with its latest position and status, and the seconds since its last report."""
    db = open_database(spark, source)
    telemetry_cols = ["latitude", "longitude", "altitude", "velocity"]
    latest_positions = materialize(get_current_positions(db, *telemetry_cols))
    fleet = db.airliner.join(latest_positions, "airliner_id", "left").withColumn(
        "now", latest_positions.agg(F.max("time")).scalar()
    )
    seconds_since_report = seconds_between("time", "now").alias("silent_seconds")
    return fleet.select(
        "airliner_id",
        "airport_id",
        "time",
        *telemetry_cols,
        "status",
        seconds_since_report,
    )


def _get_status_intervals(db: Database, tasks: int) -> DataFrame:
    return get_status_history(db, tasks).select(
        "airliner_id",
        F.col("start").alias("start_time"),
        F.coalesce("end", get_reference_time(db)).alias("end_time"),
        "status",
        F.col("size").alias("positions"),
        F.expr("end IS NULL AS is_current"),
    )


def status_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per contiguous status run of each airliner. The current run ends at the reference time."""
    duration = seconds_between("start_time", "end_time").alias("duration_seconds")
    db = open_database(spark, source)
    intervals = _get_status_intervals(db, estimate_position_partitions(db))
    return intervals.select(
        "airliner_id",
        "start_time",
        "end_time",
        "status",
        duration,
        "positions",
        "is_current",
    )


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count status transitions across the fleet and flag whether each is expected in normal operation."""
    positions = get_deduplicated_positions(open_database(spark, source)).select(
        "airliner_id", "time", "status"
    )
    is_expected = " OR ".join(
        f"(from_status = '{from_status}' AND to_status = '{to_status}')"
        for from_status, to_status in _EXPECTED_TRANSITIONS
    )
    return (
        with_previous_position(positions, "status")
        .where("previous.status != status")
        .groupBy(
            F.expr("previous.status AS from_status"), F.expr("status AS to_status")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("airliner_id").alias("airliners"),
        )
        .withColumn("expected", F.expr(is_expected))
    )


def fleet_daily_status_time(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the hours that airliners spend in each status, by base airport and date."""
    db = open_database(spark, source)
    day_start_sql = "CAST(status_date AS timestamp_ntz)"
    overlap_seconds = decimal_seconds_between(
        f"greatest(start_time, {day_start_sql})",
        f"least(end_time, {day_start_sql} + INTERVAL 1 DAY)",
    )
    tasks = estimate_position_partitions(db)
    daily_durations = (
        _get_status_intervals(db, tasks)
        .where("start_time < end_time")
        .selectExpr(
            "*",
            f"explode(sequence(date(start_time), date(end_time - {ONE_MICROSECOND}))) AS status_date",
        )
        .select(
            "airliner_id", "status_date", "status", overlap_seconds.alias("seconds")
        )
    )
    return (
        deal_out(daily_durations, tasks, "airliner_id", "status_date")
        .groupBy("airliner_id", "status_date", "status")
        .agg(F.sum("seconds").alias("seconds"))
        .join(db.airliner, "airliner_id")
        .groupBy("airport_id", "status_date", "status")
        .agg(
            F.expr(f"double(sum(seconds)) / {HOUR} AS hours"),
            F.count("*").alias("airliners"),
        )
    )


def waiting_span_with_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last time each airliner ever reported waiting for a mechanic, with all of its flight IDs."""
    db = open_database(spark, source)
    waiting_spans = materialize(
        get_deduplicated_positions(db)
        .where(f"status = '{WAITING}'")
        .groupBy("airliner_id")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .withColumn("span_seconds", seconds_between("first_time", "last_time"))
    )
    flights = salted_join(
        db.flight,
        waiting_spans.select("airliner_id"),
        ["airliner_id"],
        "flight_id",
        "left_semi",
    )
    flight_ids_by_airliner = flights.groupBy("airliner_id").agg(
        F.sort_array(F.collect_list("flight_id")).alias("flight_ids")
    )
    return waiting_spans.join(flight_ids_by_airliner, "airliner_id", "left").withColumn(
        "flight_ids", F.coalesce("flight_ids", F.array())
    )


def positions_last_arrival(spark: SparkSession, source: Source) -> DataFrame:
    """Join each maintenance status report to the airliner's most recent arrival as of the report time."""
    db = open_database(spark, source)
    reports = materialize(
        get_deduplicated_positions(db)
        .where(_NEEDS_MECHANIC)
        .select("airliner_id", "time", "status")
    )
    arrivals = db.flight.select("airliner_id", "actual_arrival_time", "flight_id")
    seconds_since_arrival = seconds_between("actual_arrival_time", "time").alias(
        "seconds_since_arrival"
    )
    reports_with_arrival = as_of_join(
        reports, arrivals, ["airliner_id"], "time", "actual_arrival_time"
    )
    return reports_with_arrival.select(
        *reports.columns, "flight_id", seconds_since_arrival
    )


def mechanic_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count airliners that need a mechanic by nearest airport, and compare with that airport's mechanic count."""
    db = open_database(spark, source)
    grounded_airliners = get_current_positions(db, "latitude", "longitude").where(
        _NEEDS_MECHANIC
    )
    status_by_column = {
        "waiting": WAITING,
        "under_check": UNDER_CHECK,
        "faulty": FAULTY,
    }
    return (
        with_nearest_airport(grounded_airliners, db.airport)
        .where("airport_id IS NOT NULL")
        .groupBy("airport_id")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') AS {column}")
                for column, status in status_by_column.items()
            )
        )
        .join(
            get_employees_by_title(db, MECHANIC).groupBy("airport_id").count(),
            "airport_id",
            "left",
        )
        .selectExpr(
            "airport_id",
            *status_by_column,
            "coalesce(count, 0) AS mechanics",
            f"({' + '.join(status_by_column)}) / count AS airliners_per_mechanic",
        )
    )


def match_hangars(spark: SparkSession, source: Source) -> DataFrame:
    """Find the smallest hangar at each airliner's base airport that fits the airliner without rotation."""
    db = open_database(spark, source)
    fits_condition = " AND ".join(
        f"hangar.{dimension} >= {dimension} AND NOT isnan(hangar.{dimension})"
        for dimension in ("length", "width", "height")
    )
    fitting_hangars_sql = f"""transform(filter(hangars, hangar -> hangar.hangar_id IS NOT NULL AND {fits_condition}),
        hangar -> struct(hangar.width * hangar.length * hangar.height AS volume, hangar.hangar_id AS hangar_id))"""
    return (
        db.airliner.join(
            db.airport.select("airport_id", "hangars"), "airport_id", "left"
        )
        .selectExpr("airliner_id", "airport_id", f"{fitting_hangars_sql} AS fitting")
        .selectExpr(
            "airliner_id",
            "airport_id",
            "array_min(fitting).hangar_id AS hangar_id",
            "array_min(fitting).volume AS volume",
            "bigint(coalesce(array_size(fitting), 0)) AS fitting_hangars",
        )
    )

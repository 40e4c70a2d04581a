"""Jobs that assign the least loaded controllers and airstrips to flights, and the supporting load reports.

Assignment jobs publish the new links together with an outcome log. They skip requests that are already
in the log, so they can be rerun incrementally as new requests arrive.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators import airstrips, controllers
from skyledger.operators.airstrips import MARGIN
from skyledger.operators.flights import get_active_flights
from skyledger.operators.intervals import coverage
from skyledger.operators.positions import (
    POSITION_KEY,
    get_current_positions,
    get_deduplicated_positions,
)
from skyledger.operators.requests import requests_of
from skyledger.operators.spatial import airspace_entries
from skyledger.schema import FREE, LANDING, READY_FOR_TAKEOFF, TAKEOFF
from skyledger.session import materialize
from skyledger.sources.warehouse import Folder, Source, Warehouse, open_database


def assign_controllers(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Process controller requests in order, assigning the airport's least loaded controller to the airliner's flight."""
    warehouse = Warehouse(spark, output, source)
    db, log_table = warehouse.db, "controller_outcome"
    requests = warehouse.unseen(
        requests_of(db.service_request, "assign_controller"), log_table, "request_id"
    )
    assignments = controllers.serve_requests(
        db, requests, ["request_id"], controllers.controller_loads(db)
    )
    outcomes = materialize(
        assignments.selectExpr("*", f"{controllers.MESSAGE} AS message")
    )
    with warehouse.update() as draft:
        draft.append(log_table, outcomes)
        draft.append("flight_employee", controllers.new_links(outcomes))
    return warehouse.read(log_table).select(
        "request_id", "flight_id", "employee_id", "outcome", "message"
    )


def airspace_handover(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Detect airspace entries in the position history and assign each a controller at that airport, in time order."""
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    log_table = "handover_outcome"
    key_cols = [*POSITION_KEY, "airport_id"]
    entries = warehouse.unseen(
        airspace_entries(get_deduplicated_positions(db), db.airport),
        log_table,
        key_cols,
    )
    assignments = controllers.serve_requests(
        db, entries, ["time", "airliner_id"], controllers.controller_loads(db)
    )
    outcomes = materialize(
        assignments.select(*key_cols, "flight_id", "employee_id", "outcome")
    )
    with warehouse.update() as draft:
        draft.append(log_table, outcomes)
        draft.append("flight_employee", controllers.new_links(outcomes))
    return warehouse.read(log_table)


def assign_landing_airstrips(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Process landing requests in order, assigning each flight the airstrip least used within 30 minutes of arrival."""
    warehouse = Warehouse(spark, output, source)
    db, log_table = warehouse.db, "landing_outcome"
    requests = warehouse.unseen(
        requests_of(db.service_request, "assign_landing"), log_table, "request_id"
    )
    outcomes = materialize(airstrips.serve_landing_requests(db, requests))
    with warehouse.update() as draft:
        draft.append(log_table, outcomes)
        draft.append("flight_airstrip", airstrips.new_links(outcomes, LANDING))
    return warehouse.read(log_table)


def assign_takeoff_airstrips(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Process takeoff requests, assigning the airstrip with the fewest airliners ready to take off or land."""
    warehouse = Warehouse(spark, output, source)
    db, log_table = warehouse.db, "takeoff_outcome"
    requests = warehouse.unseen(
        requests_of(db.service_request, "assign_takeoff"), log_table, "request_id"
    )
    outcomes = materialize(airstrips.serve_takeoff_requests(db, requests))
    with warehouse.update() as draft:
        draft.append(log_table, outcomes)
        draft.append("flight_airstrip", airstrips.new_links(outcomes, TAKEOFF))
    return warehouse.read(log_table)


def takeoff_clearance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each airliner currently ready for takeoff with its flight's takeoff airstrip and whether it is free."""
    db = open_database(spark, source)
    departures = get_active_flights(db).selectExpr(
        "airliner_id",
        "takeoff_flight_id AS flight_id",
        "takeoff_airstrip_id AS airstrip_id",
    )
    return (
        get_current_positions(db)
        .where(f"status = '{READY_FOR_TAKEOFF}'")
        .join(departures, "airliner_id", "left")
        .join(db.airstrip, "airstrip_id", "left")
        .selectExpr(
            *departures.columns,
            "current_status AS airstrip_status",
            f"current_status <=> '{FREE}' AS cleared",
        )
    )


def preview_controller_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run each controller request independently of the others, without modifying any tables."""
    db = open_database(spark, source)
    return controllers.preview_requests(
        db, requests_of(db.service_request, "assign_controller")
    )


def controller_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return each controller's name and total and pending flight counts, flagging the least loaded per airport."""
    loads = materialize(
        controllers.controller_loads(open_database(spark, source)).selectExpr(
            "employee_id",
            "airport_id",
            "concat(lastname, ' ', firstname) AS controller_name",
            "total_flights",
            "pending_flights",
        )
    )
    least_loaded = controllers.least_loaded(
        loads.dropna(subset="airport_id"),
        "airport_id",
        "employee_id",
        "pending_flights",
    )
    flagged_loads = loads.join(
        least_loaded.selectExpr("employee_id", "true AS least_loaded"),
        "employee_id",
        "left",
    )
    return flagged_loads.fillna(False, "least_loaded")


def airstrip_window_load(spark: SparkSession, source: Source) -> DataFrame:
    """For each landing request, return the load on the airport's airstrips within 30 minutes of scheduled arrival."""
    db = open_database(spark, source)
    arrivals = requests_of(db.service_request, "assign_landing").join(
        db.flight, "flight_id"
    )
    arrivals = materialize(
        arrivals.select("request_id", "airport_id", "scheduled_arrival_time")
    )
    load_rank = F.row_number().over(
        Window.partitionBy("request_id").orderBy("flight_num", "airstrip_id")
    )
    return (
        airstrips.candidate_loads(db, arrivals)
        .withColumn("rank", load_rank)
        .selectExpr(
            "request_id",
            "airstrip_id",
            f"scheduled_arrival_time - {MARGIN} AS window_start",
            f"scheduled_arrival_time + {MARGIN} AS window_end",
            "flight_num",
            "rank = 1 AS least_loaded",
        )
    )


def airstrip_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each airstrip's daily peak: the takeoff or landing with the most other movements within 30 minutes."""
    db = open_database(spark, source)
    movement_time_sql = f"""CASE usage_type WHEN '{TAKEOFF}' THEN scheduled_departure_time
                               WHEN '{LANDING}' THEN scheduled_arrival_time END"""
    movements = materialize(
        db.flight_airstrip.where(f"usage_type IN ('{TAKEOFF}', '{LANDING}')")
        .join(db.airstrip, "airstrip_id", "left_semi")
        .join(db.flight, "flight_id")
        .selectExpr("airstrip_id", f"{movement_time_sql} AS time")
    )
    windows = movements.selectExpr(
        "airstrip_id", f"time - {MARGIN} AS start", f"time + {MARGIN} AS end"
    )
    return (
        coverage(windows, movements, ["airstrip_id"])
        .groupBy("airstrip_id", F.expr("date(time) AS movement_date"))
        .agg(
            F.sum("probes").alias("movements"),
            F.max("covering").alias("peak_load"),
            F.expr("min_by(time, struct(-covering, time)) AS peak_time"),
        )
    )

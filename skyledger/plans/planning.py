"""Generate and book the flight schedule from route plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.bundles import build_flight_rows, next_ticket_number
from skyledger.operators.flights import HAS_BOTH_ENDS, get_employees_by_title
from skyledger.operators.ordered import explode_range, next_id, with_consecutive_ids
from skyledger.operators.planning import (
    PILOTS_PER_FLIGHT,
    SLOT_KEY,
    draw_schedule,
    judge_slots,
    planned_days,
    route_plans,
)
from skyledger.schema import ACTUAL_TIMES, PILOT, TIMESTAMP_TYPE
from skyledger.session import materialize
from skyledger.sources.warehouse import Folder, Source, Warehouse, open_database


def plan_flight_schedule(
    spark: SparkSession, source: Source, output: Folder | None = None, seed: int = 0
) -> DataFrame:
    """Publish ``schedule``: one slot per planned flight, with an airliner, two pilots, airstrips and controllers.

    Airliners and pilots are assigned at most once per date; a slot is not ``complete`` if its origin has none left.
    Plans that reference an unknown airport go to ``unplanned_request``.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    with warehouse.update() as draft:
        draft.replace(
            "unplanned_request", route_plans(db).where(f"NOT ({HAS_BOTH_ENDS})")
        )
        draft.replace("schedule", draw_schedule(db, seed))
    return warehouse.read("schedule")


def book_planned_flights(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    seats: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Create flights from the slots in ``schedule``, with their times, airstrips, crew and unsold tickets.

    If no schedule is published, one is generated from ``seed``. Times are derived from the route's existing flights.
    Slots that cannot be booked go to ``unbooked_slot`` with a reason (see ``operators.planning.judge_slots``) and are
    retried on the next run. Returns ``booked_slot``, which maps slots to flights; later runs skip the slots in it.
    """
    warehouse = Warehouse(spark, output, source)
    db, log_table = warehouse.db, "booked_slot"
    schedule = db.schedule if "schedule" in db else materialize(draw_schedule(db, seed))
    validated = materialize(
        judge_slots(db, warehouse.unseen(schedule, log_table, SLOT_KEY))
    )
    # Include orphaned links and tickets when allocating ids, or a new flight could reuse their flight_id.
    flight_tables = db.flight, db.flight_airstrip, db.flight_employee, db.flight_ticket
    booked = materialize(
        with_consecutive_ids(
            validated.where("reason IS NULL").drop("complete", "reason"),
            SLOT_KEY,
            flight_id=(next_id("flight_id", *flight_tables), "1"),
            first_ticket_number=(next_ticket_number(db), str(seats)),
        )
    )
    tickets = explode_range(
        booked.select("flight_id", "first_ticket_number"), "seat", "0", str(seats - 1)
    ).selectExpr(
        "first_ticket_number + seat AS ticket_number",
        "flight_id",
        "bigint(NULL) AS passenger_id",
    )
    new_flights = booked.withColumns(
        dict.fromkeys(ACTUAL_TIMES, F.lit(None).cast(TIMESTAMP_TYPE))
    )
    with warehouse.update() as draft:
        for name, df in (
            build_flight_rows(new_flights)
            | {"flight_ticket": tickets, log_table: booked}
        ).items():
            draft.append(name, df)
        draft.replace(
            "unbooked_slot",
            validated.where("reason IS NOT NULL").select(*SLOT_KEY, "reason"),
        )
    return warehouse.read(log_table)


def schedule_capacity_shortfall(spark: SparkSession, source: Source) -> DataFrame:
    """Count the planned departures that exceed airliner and pilot capacity, per airport and date."""
    db = open_database(spark, source)
    airliner_counts = db.airliner.groupBy("airport_id").agg(
        F.count("*").alias("airliners")
    )
    pilot_counts = (
        get_employees_by_title(db, PILOT)
        .groupBy("airport_id")
        .agg(F.count("*").alias("pilots"))
    )
    return (
        planned_days(route_plans(db))
        .groupBy(F.col("origin_id").alias("airport_id"), "flight_date")
        .agg(F.sum("flights_per_day").alias("slots"))
        .join(airliner_counts, "airport_id", "left")
        .join(pilot_counts, "airport_id", "left")
        .fillna(0, ["airliners", "pilots"])
        .selectExpr(
            "*",
            f"greatest(slots - least(airliners, pilots div {PILOTS_PER_FLIGHT}), 0) AS shortfall",
        )
    )

"""Ground operations derived from the position history: turnaround times and airport reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import MINUTE, decimal_seconds_between
from skyledger.operators.flights import get_flights_with_routes
from skyledger.operators.joins import as_of_join
from skyledger.operators.ordered import (
    slice_by_time,
    with_previous,
    with_running_aggregates,
)
from skyledger.operators.positions import (
    get_reference_time,
    estimate_position_partitions,
    get_status_history,
    get_valid_positions,
    with_nearest_position,
)
from skyledger.operators.rules import HAS_VALID_COORDINATES
from skyledger.operators.spatial import Vicinities
from skyledger.operators.status_rules import APPROACH_KM
from skyledger.schema import (
    ACTUAL_TIMES,
    FAULTY,
    LANDING,
    READY_FOR_TAKEOFF,
    TAKEOFF,
    UNDER_CHECK,
    WAITING,
)
from skyledger.session import materialize
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Source, open_database

_GROUND_PHASES = {
    "waiting": WAITING,
    "check": UNDER_CHECK,
    "faulty": FAULTY,
    "ready": READY_FOR_TAKEOFF,
}


def turnaround_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each airport's mean turnaround time (arrival to the airliner's next departure) in minutes, by phase.

    The phases are waiting for a mechanic, under check, faulty, ready for takeoff and other. Each is the difference in
    the airliner's cumulative time in that status between turnaround start and end, which avoids a join to positions.
    """
    db = open_database(spark, source)
    num_partitions = estimate_position_partitions(db)
    remaining_seconds = F.greatest(decimal_seconds_between("time", "end"), F.lit(0))
    signed_durations = {
        phase: F.col("sign")
        * (
            F.col(phase)
            - F.when(F.col("status") == status, remaining_seconds).otherwise(0)
        )
        for phase, status in _GROUND_PHASES.items()
    }
    duration_columns = ["ground", *_GROUND_PHASES]
    totals = (
        as_of_join(
            _get_turnaround_boundaries(db),
            _get_cumulative_phase_durations(db, num_partitions),
            ["airliner_id"],
            "time",
            "start",
            tasks=num_partitions,
        )
        .withColumns(signed_durations)
        .groupBy("destination_id")
        .agg(
            F.count("ground").alias("turnarounds"),
            *(F.sum(name).alias(name) for name in duration_columns),
        )
        .fillna(0)
        .withColumn("other", F.expr(" - ".join(duration_columns)))
    )
    mean_exprs = (
        f"double({name}) / turnarounds / {MINUTE} AS {name}_minutes"
        for name in (*duration_columns, "other")
    )
    return totals.selectExpr("destination_id AS airport_id", "turnarounds", *mean_exprs)


def _get_turnaround_boundaries(db: Database) -> DataFrame:
    """Return two rows per turnaround: its start (``sign`` -1, with ``ground`` seconds) and its end (``sign`` +1)."""
    departure, arrival = ACTUAL_TIMES
    lag_columns = ["destination_id", *ACTUAL_TIMES]
    departed_flights = (
        get_flights_with_routes(db)
        .where(f"{departure} IS NOT NULL")
        .select("airliner_id", "flight_id", *lag_columns)
    )
    unpivot_expr = (
        f"stack(2, {arrival}, -1, ground, leaves, 1, NULL) AS (time, sign, ground)"
    )
    return materialize(
        with_previous(
            slice_by_time(departed_flights, departure),
            ["airliner_id"],
            [departure, "flight_id"],
            lag_columns,
        )
        .selectExpr("airliner_id", "previous.*", f"{departure} AS leaves")
        .where(
            f"destination_id IS NOT NULL AND {departure} < {arrival} AND {arrival} < leaves"
        )
        .withColumn("ground", decimal_seconds_between(arrival, "leaves"))
        .selectExpr("airliner_id", "destination_id", unpivot_expr)
    )


def _get_cumulative_phase_durations(db: Database, num_partitions: int) -> DataFrame:
    """Return each status interval with the airliner's cumulative seconds per ground phase as of its ``end``."""
    status_intervals = materialize(
        get_status_history(db, num_partitions).withColumn(
            "end", F.coalesce("end", get_reference_time(db))
        )
    )
    phase_seconds = {
        phase: F.when(
            F.col("status") == status, decimal_seconds_between("start", "end")
        ).otherwise(0)
        for phase, status in _GROUND_PHASES.items()
    }
    sliced = slice_by_time(status_intervals.withColumns(phase_seconds), "start")
    return materialize(
        with_running_aggregates(
            sliced,
            ["airliner_id"],
            ["start"],
            tasks=num_partitions,
            **dict.fromkeys(phase_seconds, F.sum),
        )
    )


def reconcile_flight_airports(
    spark: SparkSession, source: Source, seconds: int = 30
) -> DataFrame:
    """Compare the recorded airport with the observed airport for each actual departure and arrival.

    The observed airport is the nearest within 20 km of the fix (the position closest in time, within ``seconds``). The
    ``outcome`` is ``no_fix``, ``off_airport``, ``unrecorded`` (can be backfilled), ``confirmed`` or ``mismatch``.
    """
    db = open_database(spark, source)
    departure, arrival = ACTUAL_TIMES
    endpoints = get_flights_with_routes(db).selectExpr(
        "flight_id",
        "airliner_id",
        f"""stack(2, '{TAKEOFF}', origin_id, {departure}, '{LANDING}', destination_id, {arrival})
            AS (usage_type, recorded_airport_id, time)""",
    )
    endpoint_positions = with_nearest_position(
        materialize(endpoints.where("time IS NOT NULL")),
        get_valid_positions(db),
        seconds,
    )
    outcome_expr = """CASE WHEN fix_time IS NULL THEN 'no_fix' WHEN observed_airport_id IS NULL THEN 'off_airport'
        WHEN recorded_airport_id IS NULL THEN 'unrecorded'
        WHEN recorded_airport_id = observed_airport_id THEN 'confirmed' ELSE 'mismatch' END AS outcome"""
    return (
        Vicinities(db.airport.where(HAS_VALID_COORDINATES), APPROACH_KM)
        .mark_nearest(endpoint_positions, "observed_airport_id")
        .selectExpr(
            "flight_id",
            "usage_type",
            "recorded_airport_id",
            "fix_time",
            "observed_airport_id",
            outcome_expr,
        )
    )

"""Jobs that derive statuses, actual flight times and airstrip availability from the position history.

``mark_approach``, the two ``detect`` jobs and ``release_airstrips`` evaluate each position independently against the
stored flights. The replay jobs are stateful: each takeoff and landing affects how later positions are evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.flights import IS_OPEN, get_flights_with_routes
from skyledger.operators.inspections import judge_inspections, status_rows
from skyledger.operators.integrity import judge_new_reports
from skyledger.operators.joins import union_by_name, update_by_key
from skyledger.operators.positions import (
    IS_VALID,
    POSITION_KEY,
    deduplicate_positions,
    get_invalid_reports,
    get_deduplicated_positions,
    kept_positions_where,
    get_known_positions,
    get_valid_positions,
    with_freshness,
)
from skyledger.operators.replay import approach_zones, possible_stamps, replay
from skyledger.operators.requests import requests_of
from skyledger.operators.status_rules import (
    APPROACH_COLUMNS,
    CAN_CLOSE,
    HEIGHT,
    IS_SPEEDING_OFF,
    LANDING_COLUMNS,
    LANDS,
    MAY_CAUSE_EVENT,
    OUTCOME_IF_REJECTED,
    TAKEOFF_COLUMNS,
    TAKES_OFF,
    apply_approach_rule,
    free_airstrips,
    stamp_flights,
    stored_flights_lookup,
)
from skyledger.schema import ACTUAL_TIMES, IN_FLIGHT, TIMESTAMP_TYPE, WAITING
from skyledger.session import materialize, side_by_side
from skyledger.sources.database import Database
from skyledger.sources.flight_table import store_flights
from skyledger.sources.position_table import (
    IS_UNAPPLIED,
    POSITION_TABLE,
    QUARANTINE_TABLE,
    REJECTED,
    read_recorded_positions,
    store_or_quarantine,
    store_positions,
    get_unrecorded_reports,
)
from skyledger.sources.warehouse import Folder, Source, Warehouse, open_database

_MOTION_COLUMNS = (
    *POSITION_KEY,
    "latitude",
    "longitude",
    "altitude",
    "velocity",
    "status",
)
_REPLAY_STAMP_TABLE = "replay_stamp"


def _join_stored_flights(db: Database, condition: str, *columns: str) -> DataFrame:
    """Join deduplicated positions matching a selective filter to the given columns of their active flights."""
    with side_by_side(db.flight.sparkSession) as submit:
        lookup_future = submit(stored_flights_lookup, db, *columns)
        positions_future = submit(kept_positions_where, db, condition)
    return lookup_future.result().attach(positions_future.result(), "time")


def mark_approach(spark: SparkSession, source: Source) -> DataFrame:
    """Return each position's distance to its destination, setting the status to ``ready_to_land`` within 20 km."""
    db = open_database(spark, source)
    positions = apply_approach_rule(
        stored_flights_lookup(db, *APPROACH_COLUMNS).attach(
            get_deduplicated_positions(db), "time"
        )
    )
    changed_expr = "status != reported_status AS changed"
    return positions.selectExpr(
        *POSITION_KEY,
        "approach_flight_id AS flight_id",
        "distance_km",
        "status",
        changed_expr,
    )


def detect_takeoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Return positions reported as ready for takeoff that have reached takeoff speed and 100 m above the origin."""
    takeoffs = _join_stored_flights(
        open_database(spark, source), IS_SPEEDING_OFF, *TAKEOFF_COLUMNS
    ).where(TAKES_OFF)
    return takeoffs.selectExpr(
        *POSITION_KEY,
        "takeoff_flight_id AS flight_id",
        "takeoff_airstrip_id AS airstrip_id",
        f"{HEIGHT} AS height_m",
        f"'{IN_FLIGHT}' AS status",
    )


def detect_landings(spark: SparkSession, source: Source) -> DataFrame:
    """Return stationary positions still reported as ready to land, flagging whether their flight can be closed."""
    landings = _join_stored_flights(
        open_database(spark, source), LANDS, *LANDING_COLUMNS
    )
    return landings.selectExpr(
        *POSITION_KEY,
        "landing_flight_id AS flight_id",
        "landing_airstrip_id AS airstrip_id",
        f"{CAN_CLOSE} AS can_close",
        f"'{WAITING}' AS status",
    )


def release_airstrips(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Free the airstrips used by a takeoff or landing, publish ``airstrip`` and return a before/after summary."""
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    movement_counts = materialize(
        _join_stored_flights(
            db, f"({IS_SPEEDING_OFF}) OR ({LANDS})", *TAKEOFF_COLUMNS, *LANDING_COLUMNS
        )
        .where(f"({TAKES_OFF}) OR ({LANDS})")
        .groupBy(
            F.expr(
                f"IF({LANDS}, landing_airstrip_id, takeoff_airstrip_id) AS airstrip_id"
            )
        )
        .agg(
            F.expr(f"count_if({TAKES_OFF}) AS takeoffs"),
            F.expr(f"count_if({LANDS}) AS landings"),
        )
    )
    with warehouse.update() as draft:
        draft.replace("airstrip", free_airstrips(db.airstrip, movement_counts))
    before = db.airstrip.selectExpr("airstrip_id", "current_status AS status_before")
    after = warehouse.read("airstrip").selectExpr(
        "airstrip_id", "current_status AS status_after"
    )
    return (
        before.join(after, "airstrip_id")
        .join(movement_counts, "airstrip_id", "left")
        .fillna(0, ["takeoffs", "landings"])
    )


def replay_positions(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Run all status rules over the history, and publish ``position``, ``flight`` and ``airstrip`` together.

    Invalid reports and rejected landings go to ``position_quarantine``. The job is idempotent, even when run in place:
    it starts from the reported statuses and reverts the previous run's flight times, as recorded in ``replay_stamp``.
    Returns each position's resulting status and event, and the ID of any flight whose times it set.
    """
    warehouse = Warehouse(spark, output, source)
    db = _revert_replayed_times(warehouse.base)
    new_reports = get_unrecorded_reports(db)
    history = deduplicate_positions(
        union_by_name(
            [
                new_reports.where(IS_VALID),
                *([get_valid_positions(db)] if POSITION_TABLE in db else []),
            ]
        )
    )
    replayed = replay(
        materialize(history), get_flights_with_routes(db), approach_zones(db.airport)
    )
    quarantine_dfs = [
        get_invalid_reports(new_reports),
        *(
            [db[QUARANTINE_TABLE].where(f"NOT {IS_UNAPPLIED}")]
            if QUARANTINE_TABLE in db
            else []
        ),
    ]
    with warehouse.update() as draft:
        draft.clear(POSITION_TABLE, QUARANTINE_TABLE)
        store_or_quarantine(
            draft,
            union_by_name(
                [replayed.selectExpr("*", OUTCOME_IF_REJECTED), *quarantine_dfs]
            ),
        )
        flight_events = draft.read(POSITION_TABLE).where("flight_id IS NOT NULL")
        actual_times = F.struct(*ACTUAL_TIMES)
        flights = stamp_flights(
            db.flight.withColumn("before", actual_times), flight_events
        ).withColumn("after", actual_times)
        draft.replace("flight", flights.select(db.flight.columns))
        draft.replace(
            _REPLAY_STAMP_TABLE,
            flights.where("before != after").select("flight_id", "before", "after"),
        )
        draft.replace("airstrip", free_airstrips(db.airstrip, flight_events))
    results = read_recorded_positions(warehouse.db).where(
        f"outcome IS NULL OR outcome = '{REJECTED}'"
    )
    return results.select(*POSITION_KEY, "status", "event", "flight_id")


def _revert_replayed_times(db: Database) -> Database:
    """Revert the actual times set by the last replay, skipping flights whose times have been modified since."""
    if _REPLAY_STAMP_TABLE not in db:
        return db
    unmodified_flights = (
        db[_REPLAY_STAMP_TABLE]
        .join(db.flight, "flight_id")
        .where(F.col("after") == F.struct(*ACTUAL_TIMES))
    )
    return db | Database.of(
        flight=update_by_key(
            db.flight, unmodified_flights.select("flight_id", "before.*"), "flight_id"
        )
    )


def rebuild_flight_times(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    notice_minutes: int = 15,
) -> DataFrame:
    """Recompute all actual times from the position history and publish ``flight``.

    The rules select an airliner's latest open flight, which in a preloaded schedule is far in the future. Each flight
    therefore only becomes eligible ``notice_minutes`` before its scheduled departure.
    """
    warehouse = Warehouse(spark, output, source)
    reset_flights = warehouse.base.flight.withColumns(
        dict.fromkeys(ACTUAL_TIMES, F.lit(None).cast(TIMESTAMP_TYPE))
    )
    db = warehouse.base | Database.of(flight=reset_flights)
    positions = materialize(
        get_deduplicated_positions(db).where(MAY_CAUSE_EVENT).select(*_MOTION_COLUMNS)
    )
    eligible_from = f"scheduled_departure_time - INTERVAL {notice_minutes} MINUTES"
    replayed = replay(
        positions,
        get_flights_with_routes(db),
        approach_zones(db.airport),
        eligible_from,
    )
    with warehouse.update() as draft:
        draft.replace("flight", stamp_flights(reset_flights, replayed))
    return warehouse.read("flight").select("flight_id", *ACTUAL_TIMES)


def repair_late_positions(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Correct the flight times that the streaming rules got wrong because they skip late-arriving reports.

    Replays the history with and without the late reports. Flights that differ are returned and merged into the
    ``flight`` table that ``stream_flight_state`` wrote to ``output``, or into its replayed equivalent if none exists.
    The source must contain every report the stream has consumed, and the stream must be paused while this job runs.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.base
    open_flights = materialize(get_flights_with_routes(db).where(IS_OPEN))
    zones = approach_zones(db.airport)
    positions = with_freshness(
        get_valid_positions(db).select("report_id", *_MOTION_COLUMNS), MAY_CAUSE_EVENT
    )
    candidates = materialize(
        possible_stamps(positions.drop("report_id"), open_flights, zones)
    )
    replay_mode_expr = "explode(array(true, false)) AS is_live"
    replayed = replay(
        candidates.selectExpr("*", replay_mode_expr).where("is_fresh OR NOT is_live"),
        open_flights.selectExpr("*", replay_mode_expr),
        zones,
        keys=["airliner_id", "is_live"],
    )
    updated_flights = materialize(
        stamp_flights(
            db.flight.selectExpr("*", replay_mode_expr),
            replayed,
            ("flight_id", "is_live"),
        )
    )
    stream_flights = updated_flights.where("is_live").drop("is_live")
    batch_flights = updated_flights.where("NOT is_live")
    corrections = batch_flights.select("flight_id", *ACTUAL_TIMES).subtract(
        stream_flights.select("flight_id", *ACTUAL_TIMES)
    )
    target_flights = (
        warehouse.read("flight") if "flight" in warehouse else stream_flights
    )
    with warehouse.update() as draft:
        draft.replace("flight_correction", corrections)
        draft.clear("flight")
        store_flights(
            draft,
            update_by_key(target_flights, draft.read("flight_correction"), "flight_id"),
        )
    return warehouse.read("flight_correction")


def apply_inspections(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Append a status row to ``position`` for each mechanic's report, and log them all in ``inspection_outcome``.

    New position reports are ingested first, as in ``ingest_positions``.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    requests = warehouse.unseen(
        requests_of(db.service_request, "inspection"),
        "inspection_outcome",
        "request_id",
    )
    with warehouse.update() as draft:
        store_or_quarantine(draft, judge_new_reports(db))
        outcomes = materialize(judge_inspections(requests, get_known_positions(db)))
        store_positions(draft, status_rows(outcomes))
        draft.append("inspection_outcome", outcomes)
    return warehouse.read("inspection_outcome")

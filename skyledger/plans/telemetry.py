"""Position history analysis: tracks, telemetry gaps, airspace entries and airborne proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_km, point_from_prefix
from skyledger.functions.text import literal_list_sql
from skyledger.functions.times import HOUR, MINUTE, floor_time, seconds_between
from skyledger.operators.flights import IS_COMPLETED
from skyledger.operators.ordered import slice_by_time, with_running_aggregates
from skyledger.operators.positions import (
    POSITION_KEY,
    get_deduplicated_positions,
    estimate_position_partitions,
    with_previous_position,
)
from skyledger.operators.proximity import count_nearby_airliners
from skyledger.operators.simplification import simplify_tracks
from skyledger.operators.spatial import airspace_entries
from skyledger.operators.tracks import summarize_tracks
from skyledger.schema import AIRBORNE_STATUSES
from skyledger.session import materialize
from skyledger.sources.position_table import store_positions
from skyledger.sources.warehouse import Folder, Source, Warehouse, open_database

# Airborne airliners report every 30 seconds. A gap exceeds three reporting intervals; a jump implies an impossible speed.
GAP_SECONDS = 90
JUMP_KM = 5
JUMP_VELOCITY = 1_500

HISTORY_TABLE = "position_history"
ARCHIVE_TABLE = "position_archive"


def position_history(
    spark: SparkSession, source: Source, output: Folder | None = None, buckets: int = 16
) -> DataFrame:
    """Publish every airliner's positions, newest first, partitioned by airliner bucket for ``read_position_history``."""
    warehouse = Warehouse(spark, output, source)
    positions = get_deduplicated_positions(warehouse.db).selectExpr(
        *POSITION_KEY,
        "1L AS recency",
        "latitude",
        "longitude",
        "altitude",
        "velocity",
        "status",
    )
    bucketed = (
        with_running_aggregates(
            slice_by_time(positions, newest_first=True),
            ["airliner_id"],
            [F.desc("time")],
            recency=F.sum,
        )
        .selectExpr("*", f"int(pmod(airliner_id, {buckets})) AS bucket")
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "airliner_id", "recency")
    )
    with warehouse.update(history_buckets=buckets) as draft:
        draft.replace(HISTORY_TABLE, bucketed, ["bucket"])
    return warehouse.read(HISTORY_TABLE).drop("bucket")


def read_position_history(
    spark: SparkSession, folder: Folder, airliner_id: int
) -> DataFrame:
    """Read one airliner's published history, newest first, using partition pruning and row group skipping."""
    warehouse = Warehouse(spark, folder)
    bucket = airliner_id % warehouse.marks["history_buckets"]
    history = warehouse.read(HISTORY_TABLE).where(
        f"bucket = {bucket} AND airliner_id = {airliner_id}"
    )
    return history.drop("bucket").orderBy("recency")


def archive_position_tracks(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    tolerance_km: float = 1.0,
) -> DataFrame:
    """Publish date-partitioned ``position_archive``: tracks simplified within ``tolerance_km``, keeping all status changes.

    The ``positions`` column counts each archived position plus those dropped after it. The source history is unchanged.
    """
    warehouse = Warehouse(spark, output, source)
    positions = materialize(get_deduplicated_positions(warehouse.db))
    simplified = simplify_tracks(
        positions, tolerance_km, estimate_position_partitions(warehouse.db)
    )
    with warehouse.update() as draft:
        draft.clear(ARCHIVE_TABLE)
        store_positions(draft, positions.join(simplified, POSITION_KEY), ARCHIVE_TABLE)
    return warehouse.read(ARCHIVE_TABLE).select(
        *POSITION_KEY, "latitude", "longitude", "status", "positions"
    )


def telemetry_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find time gaps and impossible position jumps between an airborne airliner's consecutive reports."""
    position_columns = ["time", "latitude", "longitude", "status"]
    positions = get_deduplicated_positions(open_database(spark, source)).select(
        "airliner_id", *position_columns
    )
    return (
        with_previous_position(positions, *position_columns)
        .where(f"previous.status IN {literal_list_sql(AIRBORNE_STATUSES)}")
        .select(
            "airliner_id",
            "previous.time",
            F.col("time").alias("next_time"),
            seconds_between("previous.time", "time").alias("gap_seconds"),
            distance_km(point_from_prefix("previous."), point_from_prefix()).alias(
                "distance_km"
            ),
        )
        .selectExpr(
            "*",
            f"gap_seconds > {GAP_SECONDS} AS is_gap",
            f"distance_km > {JUMP_KM} AND distance_km * {HOUR} > {JUMP_VELOCITY} * gap_seconds AS is_jump",
        )
        .where("is_gap OR is_jump")
    )


def flight_track_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each completed flight's position count, distance flown, maximum altitude and maximum speed."""
    db = open_database(spark, source)
    flights = db.flight.where(IS_COMPLETED)
    summaries = flights.select("flight_id").join(
        summarize_tracks(flights, get_deduplicated_positions(db)), "flight_id", "left"
    )
    return summaries.fillna(0, ["positions", "flown_km"])


def detect_airspace_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event where an airliner enters an airport's airspace and therefore needs one of its controllers."""
    db = open_database(spark, source)
    return airspace_entries(get_deduplicated_positions(db), db.airport)


def airborne_proximity(
    spark: SparkSession, source: Source, km: float = 20, height_m: int = 600
) -> DataFrame:
    """Per airliner and minute, count others within ``km`` horizontally and ``height_m`` vertically, and find the nearest."""
    airborne = get_deduplicated_positions(open_database(spark, source)).where(
        f"status IN {literal_list_sql(AIRBORNE_STATUSES)} AND altitude IS NOT NULL"
    )
    latest_exprs = (
        F.max_by(name, "time").alias(name)
        for name in ("latitude", "longitude", "altitude")
    )
    minute_positions = airborne.groupBy(
        "airliner_id", floor_time("time", MINUTE).alias("minute_start")
    ).agg(*latest_exprs)
    return count_nearby_airliners(
        minute_positions, "minute_start", km, height_m
    ).withColumnRenamed("neighbours", "close_airliners")

"""Match positions, which have no flight ID, to flights by their actual departure and arrival times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import distance_sql, point_from_prefix
from skyledger.functions.times import MINUTE, period_index_sql
from skyledger.operators.joins import Lookup, union_by_name
from skyledger.operators.ordered import SLICE, slice_by_time
from skyledger.session import SLICE_SECONDS, get_int_setting

# Shorter than nearly any flight, so that a flight covers the start or the end of every slice it overlaps.
_MAX_SLICE_SECONDS = 15 * MINUTE
_SLICES_PER_ERA = 50_000

_FIX_SQL = (
    "struct(time, double(latitude) AS latitude, double(longitude) AS longitude) AS fix"
)
_MEASURES = {
    "positions": "count(fix)",
    "km": f"sum({distance_sql(point_from_prefix('neighbour.'), point_from_prefix('fix.'))})",
    "altitude": "max(altitude)",
    "velocity": "max(velocity)",
    "first_fix": "min(fix)",
    "last_fix": "max(fix)",
}


def _explode_flight_slices(
    flights: DataFrame, positions: DataFrame, slice_seconds: int
) -> DataFrame:
    """Explode flights into time slices, clipped to the airliner's reporting periods to limit fan-out from bad dates."""
    era = F.expr(
        f"{period_index_sql('time', slice_seconds)} div {_SLICES_PER_ERA} AS era"
    )
    reporting_periods = positions.groupBy("airliner_id", era).agg(
        F.min("time").alias("first_heard"), F.max("time").alias("last_heard")
    )
    start = "greatest(actual_departure_time, first_heard)"
    end = "least(actual_arrival_time, last_heard)"
    slices_sql = f"explode(sequence({period_index_sql(start, slice_seconds)}, {period_index_sql(end, slice_seconds)})) AS {SLICE}"
    overlaps = (
        Lookup(reporting_periods, "airliner_id")
        .attach(flights, "flight_id", "inner")
        .where(f"{start} <= {end}")
    )
    return overlaps.selectExpr(*flights.columns, slices_sql)


def _join_flight_positions(
    flight_slices: DataFrame, sliced_positions: DataFrame
) -> DataFrame:
    candidates = sliced_positions.join(flight_slices, ["airliner_id", SLICE])
    return candidates.where(
        "time BETWEEN actual_departure_time AND actual_arrival_time"
    ).drop(SLICE)


def get_flight_positions(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each flight to its airliner's positions between the actual departure and arrival times, inclusive."""
    slice_seconds = get_int_setting(positions.sparkSession, SLICE_SECONDS)
    return _join_flight_positions(
        _explode_flight_slices(flights, positions, slice_seconds),
        slice_by_time(positions, seconds=slice_seconds),
    )


def summarize_tracks(flights: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the position count, distance flown and maximum altitude and velocity between each flight's actual times.

    Flights without positions are omitted. Each flight is split into one segment per time slice. A segment reads
    running aggregates from a marker row instead of joining to the positions, which avoids fan-out when flights overlap
    on a high-volume airliner. The segments are then combined, adding the distance from each segment's last fix to the
    next segment's first.
    """
    slice_seconds = min(
        _MAX_SLICE_SECONDS, get_int_setting(positions.sparkSession, SLICE_SECONDS)
    )
    sliced_positions = slice_by_time(
        positions.selectExpr("airliner_id", "time", "altitude", "velocity", _FIX_SQL),
        seconds=slice_seconds,
    )
    # The join below implies this filter. Applying it explicitly lets both branches share one scan of the feed.
    sliced_positions = sliced_positions.where(f"{SLICE} IS NOT NULL")
    flight_slices = _explode_flight_slices(
        flights, positions, slice_seconds
    ).selectExpr(
        "*",
        f"{SLICE} = {period_index_sql('actual_departure_time', slice_seconds)} AS departs",
        f"{SLICE} = {period_index_sql('actual_arrival_time', slice_seconds)} AS arrives",
    )
    # Flights that depart and arrive within one slice are rare, so join them directly to that slice's positions.
    single_slice_segments = (
        _join_flight_positions(
            flight_slices.where("departs AND arrives"), sliced_positions
        )
        .withColumn(
            "neighbour",
            F.lag("fix").over(Window.partitionBy("flight_id").orderBy("time")),
        )
        .groupBy("flight_id")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in _MEASURES.items()))
    )
    gap_distance_sql = distance_sql(
        point_from_prefix("before."), point_from_prefix("first_fix.")
    )
    return (
        union_by_name(
            [
                _aggregate_segments_at_markers(
                    flight_slices.where("NOT (departs AND arrives)"), sliced_positions
                ),
                single_slice_segments,
            ]
        )
        .withColumn(
            "before",
            F.lag("last_fix").over(
                Window.partitionBy("flight_id").orderBy("first_fix.time")
            ),
        )
        .groupBy("flight_id")
        .agg(
            F.sum("positions").alias("positions"),
            F.expr(
                f"sum(coalesce(km, 0) + coalesce({gap_distance_sql}, 0)) AS flown_km"
            ),
            F.max("altitude").alias("max_altitude"),
            F.max("velocity").alias("max_velocity"),
        )
    )


def _aggregate_segments_at_markers(
    flight_slices: DataFrame, sliced_positions: DataFrame
) -> DataFrame:
    """Aggregate positions at marker rows: from departure onward in the departure slice, up to arrival in the others."""
    markers = flight_slices.selectExpr(
        "flight_id",
        "airliner_id",
        SLICE,
        "IF(departs, actual_departure_time, actual_arrival_time) AS time",
        "IF(departs, -1, 1) AS side",
    )
    events = union_by_name([sliced_positions.selectExpr("*", "0 AS side"), markers])
    for totals_col, sort_order in {"up_to": F.asc, "onward": F.desc}.items():
        slice_window = Window.partitionBy("airliner_id", SLICE).orderBy(
            sort_order("time"), sort_order("side")
        )
        adjacent_fix = F.last("fix", ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_aggs = (
            F.expr(measure).over(running_window).alias(name)
            for name, measure in _MEASURES.items()
        )
        events = events.withColumn("neighbour", adjacent_fix).withColumn(
            totals_col, F.struct(*running_aggs)
        )
    segments = events.where("side != 0").selectExpr(
        "flight_id", "IF(side = 1, up_to, onward) AS piece"
    )
    return segments.where("piece.positions > 0").select("flight_id", "piece.*")

"""Douglas-Peucker track simplification, using time-synchronized distance as the error metric."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    distance_sql,
    point_from_prefix,
)
from skyledger.functions.times import seconds_between
from skyledger.operators.folds import process_sorted_groups
from skyledger.operators.joins import Lookup, as_of_join, salted_join, union_by_name
from skyledger.operators.positions import POSITION_KEY, compute_status_runs
from skyledger.operators.sizing import deal_out
from skyledger.session import (
    TASK_ROWS,
    materialize,
    materialize_and_measure,
    get_int_setting,
)

_SEGMENT_KEY = ["airliner_id", "start"]
_FIX_SQL = "struct(time, latitude, longitude)"


def simplify_tracks(
    positions: DataFrame, tolerance_km: float, tasks: int | None = None
) -> DataFrame:
    """Return the keys of each status run's endpoints and of the positions needed to stay within the tolerance.

    The ``positions`` output column counts a retained position plus those dropped after it. The algorithm recursively
    splits a segment at its point of maximum deviation. The initial splits use distributed aggregations, until each
    segment fits in a single task. ``tasks`` sets the parallelism of the stages that sort all positions.
    """
    max_task_rows = max(get_int_setting(positions.sparkSession, TASK_ROWS), 2)
    fixes = positions.selectExpr(
        *POSITION_KEY, "double(latitude) AS latitude", "double(longitude) AS longitude"
    )
    status_runs = materialize(
        compute_status_runs(positions, tasks).select(*_SEGMENT_KEY, "size")
    )
    segments = as_of_join(
        fixes, status_runs, ["airliner_id"], "time", "start", tasks=tasks
    )
    small_segment_dfs, endpoint_dfs = [], []
    while True:
        segments, max_segment_size = materialize_and_measure(
            segments, "coalesce(max(size), 0)"
        )
        small_segment_dfs.append(segments.where(f"size <= {max_task_rows}"))
        if max_segment_size <= max_task_rows:
            break
        segments, endpoints = _split_at_max_deviation(
            segments.where(f"size > {max_task_rows}"), tolerance_km
        )
        endpoint_dfs.append(endpoints)
    simplify = partial(_simplify_segment, tolerance_km)
    simplified = process_sorted_groups(
        union_by_name(small_segment_dfs),
        _SEGMENT_KEY,
        ["time"],
        simplify,
        "time timestamp_ntz, positions bigint",
        tasks,
    )
    # A split point belongs to two segments. Keep its count from the later one, which includes the dropped positions.
    retained = deal_out(
        union_by_name([simplified, *endpoint_dfs]), tasks, *POSITION_KEY
    )
    return retained.groupBy(POSITION_KEY).agg(F.max("positions").alias("positions"))


def _split_at_max_deviation(
    segments: DataFrame, tolerance_km: float
) -> tuple[DataFrame, DataFrame]:
    """Split segments that exceed the tolerance; return the subsegments and the endpoints of the unsplit segments."""
    endpoint_lookup = Lookup(
        segments.groupBy(_SEGMENT_KEY).agg(
            F.expr(f"min({_FIX_SQL}) AS head"), F.expr(f"max({_FIX_SQL}) AS tail")
        ),
        *_SEGMENT_KEY,
    )
    interpolated_point = Point(
        "(head.latitude + share * (tail.latitude - head.latitude))",
        "(head.longitude + share * (pmod(tail.longitude - head.longitude + 180, 360) - 180))",
    )
    deviation_sql = f"IF(time IN (head.time, tail.time), 0, {distance_sql(point_from_prefix(), interpolated_point)})"
    split_points = (
        endpoint_lookup.attach(segments, "time")
        .withColumn(
            "share",
            seconds_between("head.time", "time")
            / seconds_between("head.time", "tail.time"),
        )
        .groupBy(*_SEGMENT_KEY, "size")
        .agg(
            F.expr(f"min(struct(-{deviation_sql} AS closeness, time)) AS worst"),
            F.max("time").alias("end"),
        )
        .selectExpr(
            *_SEGMENT_KEY,
            "size",
            "end",
            f"IF(-worst.closeness > {tolerance_km}, worst.time, NULL) AS cut",
        )
    )
    split_lookup = Lookup(split_points, *_SEGMENT_KEY, "size")
    subsegments = (
        split_lookup.attach(segments, "time")
        .withColumn(
            "start",
            F.expr(
                "explode(array(IF(time <= cut, start, NULL), IF(time >= cut, cut, NULL)))"
            ),
        )
        .where("start IS NOT NULL")
        .drop("size", "end", "cut")
    )
    subsegments_with_size = salted_join(
        subsegments,
        subsegments.groupBy(_SEGMENT_KEY).agg(F.count("*").alias("size")),
        _SEGMENT_KEY,
        "time",
    )
    unsplit_segments = split_lookup.table.where("cut IS NULL")
    return subsegments_with_size, unsplit_segments.selectExpr(
        "airliner_id", "stack(2, start, size - 1, end, 1L) AS (time, positions)"
    )


def _simplify_segment(tolerance_km: float, rows: Iterator) -> Iterator[dict]:
    times, lats, lons = map(
        np.array, zip(*((row.time, row.latitude, row.longitude) for row in rows))
    )
    stack = [(0, len(times) - 1)] if len(times) > 1 else []
    while stack:
        start_idx, end_idx = stack.pop()
        if end_idx - start_idx > 1:
            interior = slice(start_idx + 1, end_idx)
            time_fractions = (times[interior] - times[start_idx]) / (
                times[end_idx] - times[start_idx]
            )
            interpolated_lats = lats[start_idx] + time_fractions * (
                lats[end_idx] - lats[start_idx]
            )
            interpolated_lons = lons[start_idx] + time_fractions * (
                (lons[end_idx] - lons[start_idx] + 180) % 360 - 180
            )
            deviations_km = _haversine_km(
                lats[interior], lons[interior], interpolated_lats, interpolated_lons
            )
            if deviations_km.max() > tolerance_km:
                split_idx = interior.start + int(deviations_km.argmax())
                stack += [(start_idx, split_idx), (split_idx, end_idx)]
                continue
        yield {"time": int(times[start_idx]), "positions": end_idx - start_idx}
    yield {"time": int(times[-1]), "positions": 1}


def _haversine_km(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    lat_term, lon_term = np.sin(np.radians([lat2 - lat1, lon2 - lon1]) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

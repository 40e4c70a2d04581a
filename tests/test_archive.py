"""Compare the track archive with a recursive Douglas-Peucker reference implementation."""

from itertools import groupby, pairwise
from operator import itemgetter

import pytest

from skyledger.plans.telemetry import archive_position_tracks
from skyledger.session import TASK_ROWS
from tests.building import read_tables, make_reports, write_tables
from tests.comparing import assert_same_rows
from tests.one_at_a_time import distance, kept

_RUN_KEY = itemgetter("airliner_id", "status")
_OUTPUT_FIELDS = itemgetter("airliner_id", "time", "latitude", "longitude", "status")


def interpolation_error(start: dict, position: dict, end: dict) -> float:
    fraction = (position["time"] - start["time"]) / (end["time"] - start["time"])
    dlat, dlon = (float(end[name] - start[name]) for name in ("latitude", "longitude"))
    interpolated = float(start["latitude"]) + fraction * dlat, float(
        start["longitude"]
    ) + fraction * ((dlon + 180) % 360 - 180)
    return distance(position, dict(zip(("latitude", "longitude"), interpolated)))


def get_retained_indices(run: list[dict], start: int, end: int) -> set[int]:
    split_index = max(
        range(start + 1, end),
        key=lambda i: interpolation_error(run[start], run[i], run[end]),
        default=None,
    )
    if (
        split_index is None
        or interpolation_error(run[start], run[split_index], run[end]) <= 1
    ):
        return {start, end}
    return get_retained_indices(run, start, split_index) | get_retained_indices(
        run, split_index, end
    )


def expected_archive_rows(source) -> list[tuple]:
    rows = []
    for _, positions in groupby(
        kept(read_tables(source)["airliner_position"]), _RUN_KEY
    ):
        run = list(positions)
        for index, next_index in pairwise(
            [*sorted(get_retained_indices(run, 0, len(run) - 1)), len(run)]
        ):
            rows.append((*_OUTPUT_FIELDS(run[index]), next_index - index))
    return rows


def test_runs_exceeding_task_row_limit_match_reference(spark, as_if_large, tmp_path):
    spark.conf.set(TASK_ROWS, "15")
    antimeridian_track = [
        (1.07**minute / 9, (178 + minute / 10 + 180) % 360 - 180)
        for minute in range(60)
    ]
    airborne = [
        (7, minute, point, 900, 700, "in_flight")
        for minute, point in enumerate(antimeridian_track)
    ]
    parked = [(7, minute, (1, 1), 0, 0, "faulty") for minute in range(60, 100)]
    source = write_tables(tmp_path, airliner_position=make_reports(*airborne, *parked))
    assert_same_rows(
        archive_position_tracks(spark, source), expected_archive_rows(source)
    )

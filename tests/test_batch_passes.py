"""Test that micro-batches and their derived DataFrames are not scanned more often than necessary."""

from collections.abc import Callable

import pytest

from skyledger.operators.ordered import SLICE, collapse_runs
from skyledger.operators.positions import classify_arrivals, compute_report_stats
from skyledger.session import materialize
from skyledger.sources.warehouse import open_database
from skyledger.streaming import airspace, feed_job, flight_state
from tests.building import at, flight, link, make_reports, write_tables
from tests.comparing import assert_same_rows
from tests.test_task_sizes import max_partition_rows


@pytest.fixture
def metered(spark) -> Callable:
    """Provide a wrapper that returns an instrumented DataFrame and a function reporting its scan count."""

    def instrument(df):
        rows_read = spark.sparkContext.accumulator(0)
        row_count = df.count()

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / row_count

    return instrument


def test_flight_state_scans_batch_and_evaluated_positions_twice(
    spark, tmp_path, monkeypatch, metered
):
    source = write_tables(
        tmp_path / "source",
        airport=[dict(airport_id=1), dict(airport_id=2, latitude=5)],
        airstrip=[
            dict(airstrip_id=i, airport_id=i, current_status="not_free") for i in (1, 2)
        ],
        flight=[flight(1, 7, 0, 60)],
        flight_airstrip=[link(1, 1, "takeoff"), link(1, 2, "landing")],
        airliner_position=make_reports(
            (7, 1, (0, 0), 150, 450, "ready_for_takeoff"),
            (7, 60, (5, 0), 0, 5, "in_flight"),
        ),
    )
    job = flight_state.FlightState(spark, source, tmp_path / "output")
    scan_counters = {}

    def materialize_and_instrument(df):
        df = materialize(df)
        if "reported_status" in df.columns:
            df, scan_counters["judged"] = metered(df)
        return df

    monkeypatch.setattr(flight_state, "materialize", materialize_and_instrument)
    batch_df, scan_counters["batch"] = metered(job.warehouse.base.airliner_position)
    job.commit(batch_df, 0)
    assert_same_rows(
        job.result(), [(7, at(1), "takeoff", 1), (7, at(60), "landing", 1)]
    )
    assert {name: get_count() for name, get_count in scan_counters.items()} == {
        "batch": 2,
        "judged": 2,
    }


def test_invalid_reports_are_quarantined_once_and_do_not_advance_watermark(
    spark, tmp_path
):
    first, late, last = make_reports(
        *((7, minute, (1, 1), 900, 700, "in_flight") for minute in (100, 5, 200))
    )
    # Synthetic reports with null keys, rule violations, or the same ID but different values.
    invalid_reports = [
        first | dict(status="lost"),
        first | dict(altitude=30_000),
        first | dict(report_id=0, time=at(900), status="lost"),
        first | dict(report_id=None),
        first | dict(report_id=4, time=None),
        first | dict(report_id=5, airliner_id=None, time=None, received_at=None),
    ]
    overlapping_batch = [
        last | dict(time=at(900)),
        last | dict(report_id=6, time=at(300)),
    ]
    job = flight_state.FlightState(
        spark, write_tables(tmp_path / "source"), tmp_path / "output"
    )
    for batch_id, rows in enumerate(
        [[], [*invalid_reports, first, late, last] * 2, overlapping_batch]
    ):
        batch_dir = write_tables(tmp_path / f"{batch_id}", airliner_position=rows)
        job.commit(open_database(spark, batch_dir).airliner_position, batch_id)
    assert_same_rows(
        job.warehouse.read("position").select("report_id"), [(1,), (3,), (6,)]
    )
    assert_same_rows(
        job.warehouse.read("position_quarantine").select("report_id", "outcome"),
        [
            (0, "enum"),
            (1, "enum"),
            (1, "range"),
            (2, "out_of_order"),
            *((key, "required") for key in (4, 5, None)),
        ],
    )


def test_reports_with_null_airliner_and_time_do_not_skew_partitions(spark, tmp_path):
    feed = [
        dict(report_id=report_id, received_at=at(10 * report_id))
        for report_id in range(900)
    ]
    batch_df = open_database(
        spark, write_tables(tmp_path, airliner_position=feed)
    ).airliner_position
    classified_df = classify_arrivals(batch_df, compute_report_stats(batch_df), [], 6)
    assert classified_df.count() == 900 and max_partition_rows(classified_df) < 300


def test_airspace_visits_scans_batch_and_new_positions_twice(
    spark, tmp_path, monkeypatch, metered
):
    feed = make_reports(
        *(
            (7, minute, (latitude, 0), 900, 700, "in_flight")
            for minute, latitude in enumerate([0, 0, 5])
        )
    )
    source = write_tables(
        tmp_path / "source",
        airport=[dict(airport_id=1, airspace_radius=50)],
        airliner_position=feed,
    )
    job = airspace.AirspaceVisits(spark, source, tmp_path / "output")
    scan_counters = {}

    def materialize_and_instrument(df):
        df, scan_counters["fresh"] = metered(materialize(df))
        return df

    monkeypatch.setattr(feed_job, "materialize", materialize_and_instrument)
    batch_df, scan_counters["batch"] = metered(job.warehouse.base.airliner_position)
    job.commit(batch_df, 0)
    assert_same_rows(job.result(), [(7, 1, at(0), at(2), 2)])
    assert {name: get_count() for name, get_count in scan_counters.items()} == {
        "batch": 2,
        "fresh": 2,
    }


def test_visit_state_persists_across_empty_invalid_and_duplicate_batches(
    spark, tmp_path
):
    track = [(0, (0, 0)), (70, (0, 0)), (140, (5, 0)), (141, (0, 0))]
    entry_report, inside_report, exit_report, reentry_report = make_reports(
        *((7, *fix, 900, 700, "in_flight") for fix in track)
    )
    # Synthetic reports with a null airliner ID, time or latitude.
    invalid_reports = [
        exit_report | {"report_id": 0, column: None}
        for column in ("airliner_id", "time", "latitude")
    ]
    source = write_tables(
        tmp_path / "source",
        airport=[dict(airport_id=1, airspace_radius=50), dict(airport_id=2)],
    )
    job = airspace.AirspaceVisits(spark, source, tmp_path / "output")
    for batch_id, rows in enumerate(
        [
            [entry_report, entry_report],
            [],
            invalid_reports,
            [entry_report, inside_report, exit_report, reentry_report],
        ]
    ):
        batch_dir = write_tables(tmp_path / f"{batch_id}", airliner_position=rows)
        job.commit(open_database(spark, batch_dir).airliner_position, batch_id)
    assert_same_rows(
        job.result(), [(7, 1, at(0), at(140), 2), (7, 1, at(141), None, 1)]
    )
    assert_same_rows(
        job.warehouse.read("controller_request"), [(7, 1, at(0)), (7, 1, at(141))]
    )


def test_collapses_runs_within_and_across_slices_in_one_scan(spark):
    rows = [
        (7, index // 6, index, value) for index, value in enumerate("ababbaaaaaaaabab")
    ]
    runs_df = collapse_runs(
        spark.createDataFrame(rows, ["key", SLICE, "place", "value"]),
        ["key"],
        "place",
        "value",
    )
    assert runs_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    spans = [
        (0, 1, 1),
        (1, 2, 1),
        (2, 3, 1),
        (3, 5, 2),
        (5, 13, 8),
        (13, 14, 1),
        (14, 15, 1),
        (15, None, 1),
    ]
    assert_same_rows(
        runs_df, [(7, value, *span) for value, span in zip("abababab", spans)]
    )

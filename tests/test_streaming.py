"""Tests that streaming results are independent of micro-batch boundaries and job restarts."""

import pytest

from skyledger.plain_sql import list_sql_jobs, statement
from skyledger.plans.flight_state import repair_late_positions
from skyledger.sources.warehouse import Snapshot, open_database
from skyledger.streaming.airspace import (
    AirspaceTraffic,
    AirspaceVisits,
    ControllerRequests,
)
from skyledger.streaming.follow import follow_feed
from tests.building import (
    at,
    flight,
    link,
    make_reports,
    make_requests,
    write_table,
    write_tables,
)
from tests.comparing import assert_same_rows


def track_accessed_folders(job, batch_df, batch_id: int, monkeypatch) -> set[str]:
    """Commit a batch and return the pre-existing folders that the commit listed or read."""
    existing = job.warehouse.folders()
    accessed = set()
    get_folder = Snapshot._folder
    with monkeypatch.context() as patch:
        patch.setattr(
            Snapshot,
            "_folder",
            lambda *args: accessed.add(get_folder(*args)) or get_folder(*args),
        )
        job.commit(batch_df, batch_id)
    return existing & accessed


def test_traffic_for_past_dates_is_not_reread_or_rewritten(
    spark, tmp_path, monkeypatch
):
    reports = make_reports(
        *((i, 1440 * (i // 2) + 5, (0, 0), 900, 700, "in_flight") for i in range(10))
    )
    source_dir = write_tables(
        tmp_path / "source",
        airport=[dict(airport_id=1, airspace_radius=50)],
        airliner_position=reports,
    )
    job = AirspaceTraffic(spark, source_dir, tmp_path / "output")
    finalized_folders = set()
    for i in range(10):
        batch_df = open_database(spark, source_dir).airliner_position.where(
            f"airliner_id = {i}"
        )
        assert finalized_folders.isdisjoint(
            track_accessed_folders(job, batch_df, i, monkeypatch)
        )
        assert finalized_folders <= job.warehouse.folders()
        if i % 2:
            finalized_folders = {
                folder
                for folder in job.warehouse.folders()
                if "late_position" not in folder
            }
    assert (
        len(finalized_folders) == 10
        and len(job.warehouse.folders() - finalized_folders) == 3
    )
    assert_same_rows(job.result(), [(1, at(1440 * day), 2, 0) for day in range(5)])


def test_request_batch_reads_crew_links_only_for_its_flights(
    spark, as_if_large, tmp_path, monkeypatch
):
    source_dir = write_tables(
        tmp_path / "source",
        employee=[dict(employee_id=1, airport_id=1, title="flight_controller")],
        flight=[flight(i, i, 0, 90) for i in range(40)],
        flight_employee=[dict(employee_id=2, flight_id=i) for i in range(40)],
        service_request=make_requests(
            *[dict(kind="assign_controller", airliner_id=7, airport_id=1)] * 2
        ),
    )
    job = ControllerRequests(spark, source_dir, tmp_path / "output")
    requests_df = open_database(spark, source_dir).service_request
    job.commit(requests_df.where("request_id = 1"), 0)
    assert (
        sum("open_flight_employee" in folder for folder in job.warehouse.folders()) > 5
    )
    accessed_folders = track_accessed_folders(
        job, requests_df.where("request_id = 2"), 1, monkeypatch
    )
    assert sorted(folder.split("/")[-2] for folder in accessed_folders) == [
        "controller_load",
        "open_flight_employee",
    ]
    assert_same_rows(
        job.warehouse.read("controller_outcome").select("outcome"),
        [("assigned",), ("duplicate",)],
    )


def test_stream_resumes_from_repaired_flight_state(spark, tmp_path):
    origin, destination = (0, 0), (5, 0)
    reports = make_reports(
        (7, 20, (2, 0), 9000, 800, "in_flight"),
        (7, 1, origin, 150, 450, "ready_for_takeoff"),
        (7, 60, destination, 0, 5, "in_flight"),
    )
    source_dir = write_tables(
        tmp_path / "source",
        airport=[
            dict(airport_id=1, latitude=origin[0]),
            dict(airport_id=2, latitude=destination[0]),
        ],
        airstrip=[dict(airstrip_id=i, airport_id=i) for i in (1, 2)],
        flight=[flight(1, 7, 0, 60)],
        flight_airstrip=[link(1, 1, "takeoff"), link(1, 2, "landing")],
        airliner_position=reports[:2],
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_table(input_dir / "0.parquet", "airliner_position", reports[:2])
    assert follow_feed(
        spark, "flight_state", source_dir, input_dir, output_dir
    ).isEmpty()
    assert_same_rows(
        repair_late_positions(spark, source_dir, output_dir), [(1, at(1), None)]
    )
    write_table(input_dir / "1.parquet", "airliner_position", reports[2:])
    assert_same_rows(
        follow_feed(spark, "flight_state", source_dir, input_dir, output_dir),
        [(7, at(60), "landing", 1)],
    )

"""Tests that task count scales with input size and task size stays bounded, for any shuffle partition setting."""

import re
import uuid
from collections.abc import Callable, Iterator

import pytest

from skyledger.catalog import discover_jobs
from skyledger.operators.positions import get_deduplicated_positions
from skyledger.operators.simplification import simplify_tracks
from skyledger.plain_sql import statement
from skyledger.session import SHUFFLE_ROWS
from skyledger.sources.warehouse import open_database
from skyledger.streaming import feed_job, flight_state
from tests.building import flight, link, make_reports, write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.test_archive import expected_archive_rows

REPORTS, TASKS = 1300, 13


@pytest.fixture
def long_feed(spark, tmp_path) -> Iterator:
    """Yield a source directory with enough reports from twenty airliners to fill ``TASKS`` tasks."""
    statuses = ["ready_for_takeoff", "in_flight", "faulty"]
    reports = make_reports(
        *(
            (n % 20, n, (n % 7, 0), 900, 300, statuses[n // 90 % 3])
            for n in range(REPORTS)
        )
    )
    spark.conf.set(SHUFFLE_ROWS, REPORTS // TASKS)
    yield write_tables(
        tmp_path / "source",
        airport=[dict(airport_id=1)],
        airstrip=[dict(airstrip_id=1, airport_id=1)],
        airliner=[
            dict(airliner_id=airliner_id, airport_id=1) for airliner_id in range(20)
        ],
        flight=[flight(1, 7, 0, 60, 0, 60), flight(2, 7, 600, 700, 600)],
        flight_airstrip=[link(1, 1, "landing"), link(2, 1, "landing")],
        airliner_position=reports,
    )
    spark.conf.unset(SHUFFLE_ROWS)


@pytest.fixture
def sized_stages(spark) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the current test's stages with at least ``TASKS`` completed tasks."""
    group_id = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()

    def count_stages() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            stage.numCompletedTasks >= TASKS
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    yield count_stages
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def assert_matches_reference_sql(spark, source_dir, job_name: str) -> None:
    assert_same_rows(
        discover_jobs()[job_name](spark, source_dir),
        run_sql(source_dir, statement(job_name))[1],
    )


def max_partition_rows(df) -> int:
    return max(
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS id")
        .groupBy("id")
        .count()
        .collect()
    )


def test_deduplication_bounds_partition_size(spark, long_feed):
    assert (
        max_partition_rows(get_deduplicated_positions(open_database(spark, long_feed)))
        < 1.5 * REPORTS / TASKS
    )


def test_daily_status_time_scales_task_count(spark, long_feed, sized_stages):
    assert_matches_reference_sql(spark, long_feed, "fleet_daily_status_time")
    assert sized_stages() >= 3


def test_snapshot_validation_scales_task_count(spark, long_feed, sized_stages):
    assert_matches_reference_sql(spark, long_feed, "publish_valid_snapshot")
    assert sized_stages() >= 2


def test_status_episodes_scales_task_count_without_implicit_hash_shuffles(
    spark, long_feed, sized_stages
):
    assert_matches_reference_sql(spark, long_feed, "status_episodes")
    assert sized_stages() >= 2
    plan = (
        discover_jobs()["status_episodes"](spark, long_feed)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search(r"hashpartitioning.*ENSURE_REQUIREMENTS", plan)


def test_turnaround_times_scales_task_count(spark, long_feed, sized_stages):
    assert_matches_reference_sql(spark, long_feed, "turnaround_times")
    assert sized_stages() >= 6


def test_track_simplification_scales_task_count(spark, long_feed, sized_stages):
    assert_same_rows(
        discover_jobs()["archive_position_tracks"](spark, long_feed),
        expected_archive_rows(long_feed),
    )
    assert sized_stages() >= 10
    simplified_df = simplify_tracks(
        get_deduplicated_positions(open_database(spark, long_feed)), 1.0, TASKS
    )
    assert max_partition_rows(simplified_df) < 1.5 * REPORTS / TASKS


def test_detects_late_and_duplicate_reports_without_join(spark, tmp_path, monkeypatch):
    reports = make_reports(
        *(
            (7, minute, (1, 1), 900, 700, "in_flight")
            for minute in (100, 100, 5, 300, 300, 200, 301)
        )
    )
    source_dir = write_tables(tmp_path / "source", airliner_position=reports + reports)
    job = flight_state.FlightState(spark, source_dir, tmp_path / "output")
    plans = []

    def capture_plans(func: Callable) -> Callable:
        def wrapper(*args):
            plans.append(args[-1]._jdf.queryExecution().executedPlan().toString())
            return func(*args)

        return wrapper

    monkeypatch.setattr(feed_job, "materialize", capture_plans(feed_job.materialize))
    monkeypatch.setattr(
        flight_state,
        "store_or_quarantine",
        capture_plans(flight_state.store_or_quarantine),
    )
    for batch_id, predicate in enumerate(["report_id = 1", "report_id > 1"]):
        job.commit(job.warehouse.base.airliner_position.where(predicate), batch_id)
    assert_same_rows(
        job.warehouse.read("position").select("report_id"), [(1,), (4,), (7,)]
    )
    late_df = job.warehouse.read("position_quarantine").select("report_id", "outcome")
    assert_same_rows(
        late_df, [(report_id, "out_of_order") for report_id in (2, 3, 5, 6)]
    )
    assert len(plans) == 4 and not any("Join" in plan for plan in plans)


def test_approach_batch_deduplication_scales_task_count(
    spark, long_feed, tmp_path, sized_stages
):
    job = flight_state.ApproachMarker(spark, long_feed, tmp_path / "output")
    positions_df = job.warehouse.base.airliner_position
    job.commit(job.prepare(positions_df.union(positions_df)), 0)
    assert sized_stages() >= 2
    assert job.warehouse.read("marked_position").count() == REPORTS
    assert_same_rows(job.result(), run_sql(long_feed, statement("stream_approach"))[1])

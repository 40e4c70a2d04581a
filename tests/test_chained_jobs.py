"""Test that jobs sharing a warehouse interpret its tables consistently."""

import pytest

from skyledger.plain_sql import statement
from skyledger.plans import flight_state, reports
from skyledger.sources.database import Database
from skyledger.sources.warehouse import open_database
from skyledger.streaming.flight_state import stream_flight_state
from tests import building
from tests.building import at, make_requests, write_tables
from tests.comparing import assert_same_rows, assert_same_tables, published, run_sql


def test_inspections_use_reports_received_since_previous_run(spark, tmp_path):
    readings = [(7, 0, 192), (7, 10, 27), (8, 10, 5)]
    feed = building.make_reports(
        *(
            (airliner_id, minute, (1, 1), altitude, 0, "faulty")
            for airliner_id, minute, altitude in readings
        )
    )
    passed_inspection = dict(kind="inspection", new_state="passed")
    requests = make_requests(
        *(
            dict(passed_inspection, airliner_id=airliner_id, event_time=at(minute + 5))
            for airliner_id, minute, _ in readings
        )
    )
    airliners = [dict(airliner_id=airliner_id, airport_id=1) for airliner_id in (7, 8)]
    for count in (1, 3):
        snapshot = dict(
            airliner_position=feed[:count], service_request=requests[:count]
        )
        source = write_tables(tmp_path / f"{count}", airliner=airliners, **snapshot)
        result_df = flight_state.apply_inspections(spark, source, tmp_path / "output")
    assert_same_rows(
        result_df.select("outcome", "altitude"),
        [("appended", altitude) for altitude in (192, 27, 5)],
    )
    assert open_database(spark, tmp_path / "output").position.count() == 6


def test_replay_preserves_reported_values_and_is_idempotent_in_place(
    spark, sample, tmp_path
):
    flight_state.replay_positions(spark, sample, tmp_path)
    replayed_db = open_database(spark, tmp_path) | Database.of(
        flight=open_database(spark, sample).flight
    )
    _, expected = run_sql(sample, statement("approaching_airliners"))
    assert expected and not reports.approaching_airliners(spark, tmp_path).isEmpty()
    assert_same_rows(reports.approaching_airliners(spark, replayed_db), expected)
    first_run_tables = published(spark, tmp_path)
    flight_state.replay_positions(spark, tmp_path, tmp_path)
    assert_same_tables(published(spark, tmp_path), first_run_tables)

"""Tests that compare the additional tables each job writes against reference SQL queries."""

import re

import pytest

from skyledger.catalog import discover_jobs
from skyledger.plain_sql import statement, expand_query
from skyledger.plans import integrity, people
from skyledger.schema import TITLE_COLUMNS, to_ddl
from skyledger.sources.warehouse import open_database
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_sql

# Queries for the expected rows, keyed by job and table. ``result`` is the output of the job's reference SQL.
EXPECTED_TABLE_QUERIES = {
    "merge_flight_times": {
        "unmerged_time_request": """
            SELECT request_id, coalesce(action, 'unmatched') AS action FROM request LEFT JOIN result USING (flight_id)
            WHERE kind IN ('set_departure', 'set_arrival') AND action IS DISTINCT FROM 'updated'""",
    },
    "merge_airstrip_status": {
        "ignored_status_request": """
            SELECT request_id, airstrip_id, new_state FROM request LEFT JOIN airstrip USING (airstrip_id)
            WHERE kind = 'set_airstrip_status'
                AND (current_status IS NULL OR (new_state IN ('free', 'not_free')) IS NOT TRUE)""",
    },
    "stream_approach": {
        "marked_position": """
            SELECT DISTINCT report_id, status AS reported_status,
                if(report_id IN (SELECT report_id FROM result), 'ready_to_land', status) AS status
            FROM valid""",
    },
    "assign_takeoff_airstrips": {
        "flight_airstrip": """
            FROM flight_airstrip
            UNION ALL SELECT airstrip_id, flight_id, 'takeoff' FROM result WHERE outcome = 'assigned'""",
    },
    "register_passengers": {
        "passenger": """
            SELECT passenger_id, passport_number, lastname FROM passenger
            UNION ALL SELECT passenger_id, passport_number, lastname FROM result WHERE is_new""",
    },
    "stream_unique_positions": {
        "position_quarantine": """
            SELECT DISTINCT report_id, broken AS outcome FROM judged_position WHERE broken IS NOT NULL""",
    },
    "merge_duplicate_passengers": {
        "passenger": "FROM passenger ANTI JOIN (FROM result WHERE passenger_id != survivor_id) USING (passenger_id)",
        "merged_passenger": """
            SELECT p.*, survivor_id FROM passenger p JOIN result USING (passenger_id)
            WHERE passenger_id != survivor_id""",
        "flight_ticket": """
            SELECT ticket_number, flight_id, coalesce(survivor_id, passenger_id) AS passenger_id
            FROM flight_ticket LEFT JOIN result USING (passenger_id)""",
    },
    "build_job_titles": {
        "employees_position": """
            SELECT title, NULL AS work_responsibilities_list FROM result WHERE outcome != 'rejected'""",
        "employee_title_quarantine": "FROM employee SEMI JOIN (FROM result WHERE outcome = 'rejected') USING (title)",
    },
}


@pytest.mark.parametrize("job", EXPECTED_TABLE_QUERIES)
def test_job_writes_expected_rows(spark, sample, tmp_path, job):
    discover_jobs()[job](spark, sample, tmp_path)
    for table, query in EXPECTED_TABLE_QUERIES[job].items():
        columns, expected = run_sql(
            sample, expand_query(f"WITH result AS ({statement(job)}) {query}")
        )
        assert expected, table
        assert_same_rows(
            open_database(spark, tmp_path)[table].select(columns), expected
        )


def test_title_table_preserves_responsibilities_and_defines_valid_titles(
    spark, tmp_path
):
    employees = [
        dict(employee_id=i, title=title)
        for i, title in enumerate(["pilot", "steward", "cook"])
    ]
    source_dir = write_tables(tmp_path / "source", employee=employees)
    existing_titles = [("steward", ["serve", "count"])]
    spark.createDataFrame(existing_titles, to_ddl(TITLE_COLUMNS)).write.parquet(
        f"{source_dir}/employees_position.parquet"
    )
    assert_same_rows(
        integrity.check_foreign_keys(spark, source_dir).select("missing_value"),
        [("pilot",), ("cook",)],
    )

    people.build_job_titles(spark, source_dir, tmp_path / "output")
    added_titles = [
        (title, None) for title in ("pilot", "flight_controller", "mechanic", "cook")
    ]
    assert_same_rows(
        open_database(spark, tmp_path / "output").employees_position,
        existing_titles + added_titles,
    )
    assert_same_rows(
        integrity.publish_valid_snapshot(spark, tmp_path / "output"),
        [("employee", "published", 3)],
    )

"""Idempotent jobs that apply requested deletes and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import literal_list_sql
from skyledger.operators.deletes import (
    Removal,
    blockers,
    plan_removal,
    refused_targets,
    requested_targets,
)
from skyledger.operators.flights import count_tickets
from skyledger.operators.joins import salted_join, update_by_key
from skyledger.operators.ordered import slice_by_range, with_previous
from skyledger.operators.requests import requests_of
from skyledger.operators.rules import ARRIVES_AFTER_DEPARTING
from skyledger.schema import ACTUAL_TIMES, AIRSTRIP_STATUSES
from skyledger.session import materialize
from skyledger.sources.database import Database
from skyledger.sources.position_table import POSITION_TABLE, store_positions
from skyledger.sources.warehouse import Draft, Folder, Source, Warehouse, open_database

_COLUMN_BY_CORRECTION = {
    "set_departure": "actual_departure_time",
    "set_arrival": "actual_arrival_time",
}


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the crew assignments that block each requested delete, directly or via cascade. Nothing is deleted."""
    db = open_database(spark, source)
    return blockers(
        db, requested_targets(db, "airport", "airliner", "flight", "employee")
    )


def delete_airports(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Cascade-delete the requested airports unless blocked by crew assignments, and return the deletion log.

    Their employees are retained, with the airport reference set to null.
    """
    return _apply_deletes(Warehouse(spark, output, source), "airport")


def delete_airliners_and_flights(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Cascade-delete the requested airliners and flights unless blocked by crew assignments; return the deletion log."""
    return _apply_deletes(Warehouse(spark, output, source), "airliner", "flight")


def delete_employees(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Delete the requested employees who have no crew assignments; return the log of applied and rejected deletes."""
    return _apply_deletes(Warehouse(spark, output, source), "employee")


def _apply_deletes(warehouse: Warehouse, *tables: str) -> DataFrame:
    db = warehouse.db
    log_table = f"{tables[0]}_deletion"
    targets = requested_targets(db, *tables)
    blocked_targets = refused_targets(db, targets)
    delete_plan = plan_removal(db, targets, blocked_targets)
    with warehouse.update() as draft:
        _write_remaining_rows(draft, db, delete_plan)
        log_entries = delete_plan.effects().union(
            blocked_targets.selectExpr("target_table", "string(target_id)", "'refused'")
        )
        draft.append(
            log_table, warehouse.unseen(log_entries, log_table, log_entries.columns)
        )
    return warehouse.read(log_table)


def _write_remaining_rows(draft: Draft, db: Database, delete_plan: Removal) -> None:
    for table in delete_plan.tables:
        if table not in draft or table in delete_plan.touched_tables:
            draft.replace(table, delete_plan.survivors(table, db[table]))
    if POSITION_TABLE in db and "airliner" in delete_plan.touched_tables:
        draft.clear(POSITION_TABLE)
        store_positions(
            draft, delete_plan.survivors("airliner_position", db[POSITION_TABLE])
        )


def erase_passengers(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Delete the requested passengers, keep their tickets as unsold, and return the affected flights."""
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    delete_plan = plan_removal(db, requested_targets(db, "passenger"))
    cleared_tickets = delete_plan.mark("flight_ticket", db.flight_ticket).where(
        "action = 'nulled'"
    )
    with warehouse.update() as draft:
        _write_remaining_rows(draft, db, delete_plan)
        draft.append(
            "cleared_ticket", cleared_tickets.select("flight_id", "ticket_number")
        )
    return (
        warehouse.read("cleared_ticket")
        .groupBy("flight_id")
        .agg(F.sort_array(F.collect_list("ticket_number")).alias("cleared_tickets"))
        .join(count_tickets(warehouse.read("flight_ticket")), "flight_id")
        .selectExpr("flight_id", "tickets", "cleared_tickets", "sold AS sold_after")
    )


def merge_flight_times(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge the latest manual correction of each actual time into ``flight``; return all flights with the action taken.

    A flight's corrections are rejected together if they would leave an arrival without an earlier departure. Rejected
    requests and requests for unknown flights are written to ``unmerged_time_request``.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    requests = requests_of(db.service_request, *_COLUMN_BY_CORRECTION)
    latest_correction_aggs = (
        F.expr(
            f"max_by(struct(event_time), IF(kind = '{kind}', request_id, NULL)) AS {kind}"
        )
        for kind in _COLUMN_BY_CORRECTION
    )
    corrected_time_exprs = (
        f"IF({kind} IS NULL, {column}, {kind}.event_time) AS {column}"
        for kind, column in _COLUMN_BY_CORRECTION.items()
    )
    corrections = materialize(
        db.flight.join(
            requests.groupBy("flight_id").agg(*latest_correction_aggs), "flight_id"
        )
        .selectExpr("flight_id", *corrected_time_exprs)
        .selectExpr(
            "*", f"IF({ARRIVES_AFTER_DEPARTING}, 'updated', 'refused') AS action"
        )
    )
    actions = corrections.select("flight_id", "action")
    request_outcomes = salted_join(
        requests, actions, ["flight_id"], "request_id"
    ).fillna("unmatched", "action")
    updates = corrections.where("action = 'updated'").drop("action")
    with warehouse.update() as draft:
        draft.replace("flight", update_by_key(db.flight, updates, "flight_id"))
        draft.replace(
            "unmerged_time_request", request_outcomes.where("action != 'updated'")
        )
    merged_flights = warehouse.read("flight").select("flight_id", *ACTUAL_TIMES)
    return merged_flights.join(actions, "flight_id", "left").fillna(
        "untouched", "action"
    )


def merge_airstrip_status(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge the controllers' free/occupied updates into ``airstrip``; return each airstrip's status before and after.

    Requests with an unknown airstrip or status are written to ``ignored_status_request``.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    initial_statuses = db.airstrip.selectExpr(
        "airstrip_id", "current_status AS status_before"
    )
    requests = requests_of(db.service_request, "set_airstrip_status").join(
        initial_statuses, "airstrip_id", "left"
    )
    requests = slice_by_range(requests, "airstrip_id", "request_id")
    is_valid = f"status_before IS NOT NULL AND (new_state IN {literal_list_sql(AIRSTRIP_STATUSES)}) IS TRUE"
    agg_exprs = [
        "max_by(new_state, request_id) AS new_state",
        "max(request_id) AS last_request_id",
        "count_if(new_state != coalesce(previous.new_state, status_before)) AS changes",
    ]
    requests_with_previous = with_previous(
        requests.where(is_valid), ["airstrip_id"], ["request_id"], ["new_state"]
    )
    report = materialize(
        initial_statuses.join(
            requests_with_previous.groupBy("airstrip_id").agg(*map(F.expr, agg_exprs)),
            "airstrip_id",
            "left",
        ).selectExpr(
            *initial_statuses.columns,
            "coalesce(new_state, status_before) AS status_after",
            "last_request_id",
            "coalesce(changes, 0) AS changes",
        )
    )
    updates = report.selectExpr("airstrip_id", "status_after AS current_status")
    invalid_requests = requests.where(f"NOT ({is_valid})").select(
        "request_id", "airstrip_id", "new_state"
    )
    with warehouse.update() as draft:
        draft.replace("airstrip", update_by_key(db.airstrip, updates, "airstrip_id"))
        draft.replace("ignored_status_request", invalid_requests)
    return report

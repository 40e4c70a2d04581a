"""Load master data, position reports and flight bundles. Jobs are idempotent: reruns do not duplicate rows."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import bundles
from skyledger.operators.integrity import judge_new_reports, judge_rows
from skyledger.operators.joins import union_by_name, with_membership_flag
from skyledger.operators.ordered import next_id, with_consecutive_ids
from skyledger.schema import BUNDLE_POSITION_FIELDS, PASSENGER_DETAILS, TABLES
from skyledger.session import materialize, side_by_side
from skyledger.sources.csv_files import read_csv, write_csv
from skyledger.sources.position_table import (
    read_recorded_positions,
    store_or_quarantine,
    store_positions,
)
from skyledger.sources.warehouse import Draft, Folder, Source, Warehouse, open_database

# Master tables in load order (airports first), mapped to their label and measure expressions in the load report.
_MASTER_TABLES = {
    "airport": ("name", "latitude"),
    "airstrip": ("current_status", "latitude"),
    "airliner": ("NULL", "length"),
    "employee": ("lastname", "age"),
}


def export_master_csv(spark: SparkSession, source: Source, folder: Folder) -> None:
    """Write the four master tables to ``<folder>/<table>.csv``. Drops ``hangars``, since CSV does not support arrays."""
    db = open_database(spark, source)
    with side_by_side(spark) as submit:
        for name in _MASTER_TABLES:
            submit(write_csv, db[name].drop("hangars"), f"{folder}/{name}.csv")


def import_master_csv(
    spark: SparkSession, folder: Folder, output: Folder | None = None
) -> DataFrame:
    """Load ``<folder>/<table>.csv`` into the four typed master tables and return a per-record load report.

    Rejected records go to ``<table>_quarantine`` with a ``reason``: ``bad_value`` if a field cannot be cast, otherwise
    the first violated schema constraint. Records that reference a rejected airport are rejected too. So are all
    records with a duplicate primary key, since there is no way to tell which one is correct.
    """
    warehouse = Warehouse(spark, output)
    with warehouse.update() as draft:
        for name in _MASTER_TABLES:
            validated = _validate_csv_records(
                spark, f"{folder}/{name}.csv", name, draft
            )
            draft.clear(name, f"{name}_quarantine")
            draft.split(validated, "reason IS NULL", name, f"{name}_quarantine")
            draft.hide(name, "reason", "bad_values")
    return union_by_name(
        union_by_name(
            [warehouse.read(name), warehouse.read(f"{name}_quarantine")]
        ).selectExpr(
            f"'{name}' AS table_name",
            f"{TABLES[name].key[0]} AS record_id",
            f"string({label}) AS label",
            f"double({measure}) AS measure",
            "reason",
        )
        for name, (label, measure) in _MASTER_TABLES.items()
    )


def _validate_csv_records(
    spark: SparkSession, path: str, table_name: str, draft: Draft
) -> DataFrame:
    """Read a table's CSV records and add a rejection ``reason`` (null if valid). The CSV is parsed only once."""
    key = TABLES[table_name].key[0]
    columns = TABLES[table_name].columns
    records = materialize(
        read_csv(
            spark,
            path,
            {column: columns[column] for column in columns if column != "model"},
        )
    )
    duplicate_keys = records.groupBy(key).count().where("count > 1")
    validated = judge_rows(
        with_membership_flag(records, duplicate_keys, [key], "is_repeated"),
        table_name,
        draft.db.get,
    )
    reason_expr = "IF(size(bad_values) > 0, 'bad_value', coalesce(outcome, IF(is_repeated, 'unique', NULL))) AS reason"
    return validated.selectExpr(*records.columns, reason_expr)


def load_master_csv(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Export the master tables to CSV, import them into a warehouse and return the per-record load report."""
    root = Warehouse(spark, output).root
    export_folder = f"{root}/exports/{uuid.uuid4().hex}"
    export_master_csv(spark, source, export_folder)
    return import_master_csv(spark, export_folder, root)


def ingest_positions(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Append accepted reports to ``position`` and the rest to ``position_quarantine``; return each report's outcome.

    A report is accepted if it is valid, references a known airliner and is the first for that airliner and time.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    with warehouse.update() as draft:
        store_or_quarantine(draft, judge_new_reports(db))
    delivery_counts = db.airliner_position.groupBy("report_id").agg(
        F.count("*").alias("deliveries")
    )
    loaded = delivery_counts.join(read_recorded_positions(warehouse.db), "report_id")
    return loaded.selectExpr(
        "report_id",
        "coalesce(outcome, 'stored') AS outcome",
        "deliveries",
        "position_date",
    )


def conform_bundle_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Cast the bundles' positions from strings to the position table's types, listing columns that failed to cast."""
    return bundles.extract_positions(
        bundles.deduplicate_bundles(open_database(spark, source).flight_bundle)
    )


def load_flight_bundles(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Load each bundle atomically into the flight, link, position, passenger and ticket tables.

    Rejected bundles go to ``bundle_quarantine``. Returns ``bundle_outcome``: each bundle's new flight or rejection
    reason. New reports in the position feed are ingested first, as in ``ingest_positions``.
    """
    warehouse = Warehouse(spark, output, source)
    db, log_table = warehouse.db, "bundle_outcome"
    with warehouse.update() as draft:
        store_or_quarantine(draft, judge_new_reports(db))
        new_bundles = materialize(
            warehouse.unseen(
                bundles.deduplicate_bundles(db.flight_bundle), log_table, "bundle_id"
            )
        )
        rejected = materialize(bundles.find_rejected_bundles(db, new_bundles))
        draft.append(
            "bundle_quarantine",
            new_bundles.select(db.flight_bundle.columns).join(rejected, "bundle_id"),
        )
        accepted = materialize(
            bundles.assign_surrogate_keys(
                db, new_bundles.join(rejected, "bundle_id", "left_anti")
            )
        )
        for name, df in bundles.build_table_rows(accepted).items():
            draft.append(name, df)
        store_positions(
            draft,
            bundles.extract_positions(accepted).select(
                "airliner_id", *BUNDLE_POSITION_FIELDS
            ),
        )
        draft.append(
            log_table,
            union_by_name(
                [
                    rejected,
                    accepted.select(
                        "bundle_id", "flight_id", "sold_tickets", "empty_tickets"
                    ),
                ]
            ),
        )
    return warehouse.read(log_table)


def issue_tickets(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish ``issued_ticket``: consecutively numbered tickets for each bundle's passengers, then its empty seats."""
    warehouse = Warehouse(spark, output, source)
    db, table = warehouse.db, bundles.ISSUED_TICKETS
    new_bundles = warehouse.unseen(
        bundles.deduplicate_bundles(db.flight_bundle), table, "bundle_id"
    ).selectExpr(
        "bundle_id",
        "sold_tickets",
        "empty_tickets",
        "transform(passengers.passport_number, passport_number -> struct(passport_number)) AS passengers",
    )
    start_number = bundles.next_ticket_number(db)
    numbered = with_consecutive_ids(
        new_bundles,
        ["bundle_id"],
        first_ticket_number=(start_number, bundles.SEAT_COUNT_SQL),
    )
    with warehouse.update() as draft:
        draft.append(table, bundles.build_tickets(numbered))
    return warehouse.read(table)


def register_passengers(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Append the bundles' new passports to ``passenger`` in first-booking order; return one row per booked passport."""
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    booking_expr = f"struct(bundle_id, seat_no, {', '.join(PASSENGER_DETAILS)})"
    passport_holders = db.passenger.groupBy("passport_number").agg(
        F.expr("min(struct(passenger_id, lastname)) AS holder")
    )
    booked = materialize(
        bundles.extract_passengers(bundles.deduplicate_bundles(db.flight_bundle))
        .where(bundles.IS_VALID_PASSENGER)
        .groupBy("passport_number")
        .agg(F.expr(f"min({booking_expr}) AS first"), F.count("*").alias("bookings"))
        .join(passport_holders, "passport_number", "left")
    )
    existing = booked.where("holder IS NOT NULL").selectExpr(
        "passport_number", "holder.*", "bookings", "false AS is_new"
    )
    new = booked.where("holder IS NULL").selectExpr(
        "first.*", "bookings", "true AS is_new"
    )
    new = with_consecutive_ids(
        new,
        ["bundle_id", "seat_no"],
        passenger_id=(next_id("passenger_id", db.passenger), "1"),
    )
    with warehouse.update() as draft:
        draft.append("passenger", new.select(db.passenger.columns))
    return union_by_name([existing, new]).select(
        "passport_number", "passenger_id", "is_new", "lastname", "bookings"
    )

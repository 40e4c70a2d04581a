"""Exports for downstream systems: denormalized flight records and passenger manifests."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import format_timestamp
from skyledger.operators.ordered import slice_by_range, with_running_aggregates
from skyledger.schema import FLIGHT_TIMES, PASSENGER_DETAILS
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Folder, Source, Warehouse

FLIGHT_RECORD_SCHEMA = f"""flight_id bigint, airliner_id bigint, {", ".join(f"{name} string" for name in FLIGHT_TIMES)},
    airstrips array<struct<airstrip_id: bigint, usage_type: string>>, employee_ids array<bigint>, tickets_num bigint,
    passengers array<struct<ticket_number: bigint, {", ".join(f"{name}: string" for name in PASSENGER_DETAILS)}>>"""


def build_flight_records(db: Database) -> DataFrame:
    """Build one ``FLIGHT_RECORD_SCHEMA`` row per flight, with string timestamps and nested arrays sorted by key."""
    passenger_struct_sql = f"struct(ticket_number, {', '.join(PASSENGER_DETAILS)})"
    array_specs = {
        "airstrips": (db.flight_airstrip, "struct(airstrip_id, usage_type)"),
        "employee_ids": (db.flight_employee, "employee_id"),
        "passengers": (
            db.flight_ticket.join(db.passenger, "passenger_id"),
            passenger_struct_sql,
        ),
    }
    records = db.flight.withColumns(
        {name: format_timestamp(name) for name in FLIGHT_TIMES}
    )
    for name, (child_rows, element_sql) in array_specs.items():
        flight_arrays = child_rows.groupBy("flight_id").agg(
            F.expr(f"sort_array(collect_list({element_sql})) AS {name}")
        )
        records = records.join(flight_arrays, "flight_id", "left").withColumn(
            name, F.coalesce(name, F.array())
        )
    ticket_counts = db.flight_ticket.groupBy("flight_id").agg(
        F.count("*").alias("tickets_num")
    )
    return records.join(ticket_counts, "flight_id", "left").fillna(0, "tickets_num")


def export_flight_bundles(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Export all flights as JSON Lines, replacing the previous export, then read them back and return a summary."""
    warehouse = Warehouse(spark, output, source)
    export_dir = f"exports/{uuid.uuid4().hex}"
    with warehouse.update(flight_export=export_dir):
        build_flight_records(warehouse.db).write.json(f"{warehouse.root}/{export_dir}")
    return read_flight_export(spark, warehouse.root).selectExpr(
        "flight_id",
        "airliner_id",
        *FLIGHT_TIMES,
        "airstrips.airstrip_id AS airstrip_ids",
        "employee_ids",
        "tickets_num",
        "passengers.passport_number AS passport_numbers",
    )


def read_flight_export(spark: SparkSession, warehouse_dir: Folder) -> DataFrame:
    """Read the latest flight export from a warehouse directory."""
    warehouse = Warehouse(spark, warehouse_dir)
    return spark.read.json(
        f"{warehouse.root}/{warehouse.marks['flight_export']}",
        FLIGHT_RECORD_SCHEMA,
        mode="FAILFAST",
    )


def publish_passenger_manifests(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish the ``manifest`` table, partitioned by flight date, numbering each flight's passengers in name order."""
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    order_cols = ["lastname", "firstname", "ticket_number"]
    flight_dates = db.flight.selectExpr(
        "flight_id", "date(scheduled_departure_time) AS flight_date"
    )
    manifest_lines = (
        db.flight_ticket.join(flight_dates, "flight_id")
        .join(db.passenger, "passenger_id")
        .selectExpr("*", "1L AS line")
    )
    manifests = (
        with_running_aggregates(
            slice_by_range(manifest_lines, "flight_id", *order_cols),
            ["flight_id"],
            order_cols,
            line=F.sum,
        )
        .selectExpr(
            "flight_id",
            "int(line) AS line_no",
            "flight_date",
            "ticket_number",
            "concat_ws(' ', lastname, firstname, patronymic) AS full_name",
            "passport_number",
            "citizenship",
        )
        .hint("rebalance", "flight_date")
        .sortWithinPartitions("flight_date", "flight_id", "line_no")
    )
    with warehouse.update() as draft:
        draft.replace("manifest", manifests, ["flight_date"])
    return warehouse.read("manifest")

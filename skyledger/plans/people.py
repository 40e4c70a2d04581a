"""Deduplicate passengers by passport number and maintain the job title reference table."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.integrity import standard_titles
from skyledger.operators.joins import Lookup, salted_join, union_by_name
from skyledger.operators.rules import TITLE_LENGTH_CHECK
from skyledger.schema import TITLE_COLUMNS, TITLE_TABLE
from skyledger.session import materialize
from skyledger.sources.warehouse import Folder, Source, Warehouse


def merge_duplicate_passengers(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge passengers whose passport numbers match after trimming spaces and uppercasing ASCII letters.

    The lowest id in each group is the survivor and is assigned the group's tickets. The other records move to ``merged_passenger``
    with their ``survivor_id``. Returns every member of the groups found by this run, with ticket counts before and after.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    normalized_passport = F.translate(
        F.trim("passport_number"), string.ascii_lowercase, string.ascii_uppercase
    )
    passport_holders = db.passenger.select(
        "passenger_id", normalized_passport.alias("passport")
    ).where("passport != ''")
    groups = passport_holders.groupBy("passport").agg(
        F.min("passenger_id").alias("survivor_id"), F.count("*").alias("holders")
    )
    duplicates = salted_join(
        passport_holders,
        groups.where("holders > 1"),
        ["passport"],
        "passenger_id",
        "inner",
    )
    survivor_lookup = Lookup(
        duplicates.select("passenger_id", "survivor_id"), "passenger_id"
    )
    passengers = survivor_lookup.attach(db.passenger, "passenger_id")
    tickets = survivor_lookup.attach(db.flight_ticket, "ticket_number")
    with warehouse.update() as draft:
        draft.replace(
            "passenger",
            passengers.where("(passenger_id = survivor_id) IS NOT FALSE").drop(
                "survivor_id"
            ),
        )
        draft.append(
            "merged_passenger", passengers.where("passenger_id != survivor_id")
        )
        reassigned_tickets = tickets.withColumn(
            "passenger_id", F.coalesce("survivor_id", "passenger_id")
        )
        draft.replace(
            "flight_ticket", reassigned_tickets.select(db.flight_ticket.columns)
        )
    ticket_owners = tickets.where("survivor_id IS NOT NULL").selectExpr(
        "survivor_id",
        "stack(2, passenger_id, true, survivor_id, false) AS (passenger_id, is_before)",
    )
    count_exprs = [
        F.expr("count_if(is_before) AS tickets_before"),
        F.expr("count_if(NOT is_before) AS tickets_after"),
    ]
    return (
        union_by_name([survivor_lookup.table, ticket_owners])
        .groupBy(survivor_lookup.table.columns)
        .agg(*count_exprs)
    )


def build_job_titles(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Add the standard titles and any valid titles in use to ``employees_position``, and count employees per title.

    Existing titles keep their responsibilities. Employees with a still unmatched title go to ``employee_title_quarantine``.
    Subsequent integrity and loading jobs validate titles against ``employees_position``.
    """
    warehouse = Warehouse(spark, output, source)
    db = warehouse.db
    standard = standard_titles(spark).selectExpr("title", "true AS standard")
    outcome_expr = f"CASE WHEN bool_or(standard) THEN 'standard' WHEN {TITLE_LENGTH_CHECK.holds} THEN 'added' ELSE 'rejected' END"
    report = materialize(
        union_by_name([db.employee.select("title", "employee_id"), standard])
        .groupBy("title")
        .agg(
            F.expr(outcome_expr).alias("outcome"),
            F.count("employee_id").alias("employees"),
        )
    )
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in TITLE_COLUMNS.items()
        if name != "title"
    )
    valid_titles = report.where("outcome != 'rejected'").selectExpr(
        "title", *null_exprs
    )
    with warehouse.update() as draft:
        draft.append(TITLE_TABLE, warehouse.unseen(valid_titles, TITLE_TABLE, "title"))
        draft.replace(
            "employee_title_quarantine", draft.unseen(db.employee, TITLE_TABLE, "title")
        )
    return report

"""Jobs that validate tables against the schema constraints and publish a snapshot of the valid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import format_timestamp
from skyledger.operators.integrity import (
    job_titles,
    judge_passengers,
    judge_reports,
    judge_rows,
    orphans,
    repeated_values,
)
from skyledger.operators.joins import union_by_name
from skyledger.operators.rules import (
    ARRIVES_AFTER_DEPARTING,
    COORDINATE_CHECKS,
    get_table_checks,
    row_key_sql,
    find_violations,
)
from skyledger.schema import (
    ACTUAL_TIMES,
    FOREIGN_KEYS,
    CONSTRAINED_TABLES,
    get_foreign_keys,
)
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Draft, Folder, Source, Warehouse, open_database

_TABLES_WITH_VALUE_RULES = (
    "airport",
    "airstrip",
    "employee",
    "passenger",
    "flight_airstrip",
    "airliner_position",
)


def audit_row_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return every not-null, enum, range or coordinate constraint violation, by table, row and column."""
    db = open_database(spark, source)
    violations = {
        table: find_violations(db[table], get_table_checks(table), row_key_sql(table))
        for table in _TABLES_WITH_VALUE_RULES
    }
    violations["hangar"] = find_violations(
        db.airport.selectExpr("inline(hangars)"),
        [*COORDINATE_CHECKS],
        "string(hangar_id)",
    )
    return union_by_name(
        df.selectExpr(f"'{table}' AS table_name", "*")
        for table, df in violations.items()
    ).distinct()


def check_primary_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and duplicate primary keys in each stored table. The other jobs assume there are none."""
    db = open_database(spark, source)
    stored_tables = (
        table for table in CONSTRAINED_TABLES if table != "airliner_position"
    )
    key_dfs = [
        db[table].selectExpr(
            f"'{table}' AS table_name", f"{row_key_sql(table)} AS row_key"
        )
        for table in stored_tables
    ]
    hangars = db.airport.selectExpr("explode(hangars.hangar_id) AS id")
    agg_exprs = [
        "sum(count) AS row_count",
        "sum(IF(row_key IS NULL, count, 0)) AS keyless_rows",
        "count(IF(count > 1, row_key, NULL)) AS repeated_keys",
        "min(IF(count > 1, row_key, NULL)) AS example_key",
    ]
    return (
        union_by_name(
            [
                *key_dfs,
                hangars.selectExpr("'hangar' AS table_name", "string(id) AS row_key"),
            ]
        )
        .groupBy("table_name", "row_key")
        .count()
        .groupBy("table_name")
        .agg(*map(F.expr, agg_exprs))
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate passport numbers, and duplicate (airliner, time) keys among position reports."""
    db = open_database(spark, source)
    key_exprs = {
        "passenger": F.col("passport_number"),
        "airliner_position": F.concat_ws("/", "airliner_id", format_timestamp("time")),
    }
    return union_by_name(
        repeated_values(db[table], table).select(
            F.lit(table).alias("table_name"),
            key_expr.alias("key_value"),
            "row_count",
            "id_count",
            "lowest_id",
        )
        for table, key_expr in key_exprs.items()
    )


def check_flight_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights that arrived without a strictly earlier departure, along with the type of violation."""
    problem_expr = """CASE WHEN actual_departure_time IS NULL THEN 'no_departure'
        WHEN actual_departure_time = actual_arrival_time THEN 'same_time' ELSE 'arrival_first' END AS problem"""
    invalid_flights = open_database(spark, source).flight.where(
        f"NOT ({ARRIVES_AFTER_DEPARTING})"
    )
    return invalid_flights.selectExpr(
        "flight_id", "airliner_id", *ACTUAL_TIMES, problem_expr
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return every referenced ID or job title that does not exist, with the number of rows referencing it."""
    db = open_database(spark, source)
    title_counts = (
        db.employee.where("title IS NOT NULL")
        .groupBy("title")
        .agg(F.count("*").alias("row_count"))
    )
    unknown_titles = title_counts.join(job_titles(spark, db.get), "title", "left_anti")
    violations = [(fk.child, fk.column, orphans(db, fk)) for fk in FOREIGN_KEYS] + [
        ("employee", "title", unknown_titles)
    ]
    return union_by_name(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"string({column}) AS missing_value",
            "row_count",
        )
        for table, column, df in violations
    )


def publish_valid_snapshot(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish the valid rows, write the rest to ``<table>_quarantine``, and return row counts by table and outcome.

    Child tables are validated against their published parents, so rejections cascade and the snapshot has no orphans.
    """
    warehouse = Warehouse(spark, output, source)
    with warehouse.update() as draft:
        for table in sorted(CONSTRAINED_TABLES, key=_get_dependency_depth):
            draft.clear(table, f"{table}_quarantine")
            draft.split(
                _validate_table(warehouse.base, table, draft),
                "outcome IS NULL",
                table,
                f"{table}_quarantine",
            )
            draft.hide(table, "outcome", "copies")
    outcome_dfs = []
    for table in CONSTRAINED_TABLES:
        table_name_expr = f"'{table}' AS table_name"
        outcome_dfs.append(
            warehouse.read(table).selectExpr(
                table_name_expr, "'published' AS outcome", "1L AS copies"
            )
        )
        outcome_dfs.append(
            warehouse.read(f"{table}_quarantine").selectExpr(
                table_name_expr, "outcome", "copies"
            )
        )
    return (
        union_by_name(outcome_dfs)
        .groupBy("table_name", "outcome")
        .agg(F.sum("copies").alias("row_count"))
    )


def _get_dependency_depth(table: str) -> int:
    """Return a table's depth in the foreign key graph. Tables at the same depth can be written concurrently."""
    return max(
        (1 + _get_dependency_depth(fk.parent) for fk in get_foreign_keys(table)),
        default=0,
    )


def _validate_table(db: Database, table: str, draft: Draft) -> DataFrame:
    """Return each row with its validation ``outcome`` and the number of input rows it represents (``copies``)."""
    if table == "airliner_position":
        # If a valid report was delivered more than once, publish one copy and quarantine the rest as duplicates.
        outcome_counts_expr = """array(struct(outcome, IF(outcome IS NULL, 1, deliveries) AS copies),
                          struct('unique' AS outcome, IF(outcome IS NULL, deliveries - 1, 0) AS copies))"""
        reports = judge_reports(db[table], draft.read, "unique")
        return reports.selectExpr(
            *db[table].columns, f"inline({outcome_counts_expr})"
        ).where("copies > 0")
    get_parent = draft.db.get
    validated = (
        judge_passengers(db[table], get_parent)
        if table == "passenger"
        else judge_rows(db[table], table, get_parent)
    )
    return validated.selectExpr("*", "1L AS copies")

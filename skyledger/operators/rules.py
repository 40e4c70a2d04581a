"""Row-level schema constraints, defined once and shared by filtering, quarantining and auditing."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.text import literal_list_sql
from skyledger.schema import AIRLINER_STATUSES, AIRSTRIP_STATUSES, TABLES, USAGE_TYPES


class Check(NamedTuple):
    """A column constraint, violated only when ``holds`` is false, so nulls pass every rule except ``required``."""

    rule: str
    column: str
    holds: str


def _enum_check(column: str, allowed_values: tuple[str, ...]) -> Check:
    return Check("enum", column, f"{column} IN {literal_list_sql(allowed_values)}")


COORDINATE_CHECKS = (
    Check("coordinates", "latitude", "latitude >= -90 AND latitude <= 90"),
    Check("coordinates", "longitude", "longitude >= -180 AND longitude <= 180"),
)
HAS_VALID_COORDINATES = " AND ".join(check.holds for check in COORDINATE_CHECKS)
ARRIVES_AFTER_DEPARTING = "actual_arrival_time IS NULL OR (actual_departure_time < actual_arrival_time) IS TRUE"
TITLE_LENGTH_CHECK = Check(
    "range", "title", "length(title) >= 2 AND length(title) <= 50"
)

# Value constraints for each table, in evaluation order.
_VALUE_CHECKS = {
    "airport": (Check("range", "altitude", "altitude < 2000"), *COORDINATE_CHECKS),
    "airstrip": (_enum_check("current_status", AIRSTRIP_STATUSES), *COORDINATE_CHECKS),
    "employee": (TITLE_LENGTH_CHECK, Check("range", "age", "age > 18 AND age < 80")),
    "passenger": (Check("range", "passport_number", "length(passport_number) <= 20"),),
    "flight": (Check("times", "actual_arrival_time", ARRIVES_AFTER_DEPARTING),),
    "flight_airstrip": (_enum_check("usage_type", USAGE_TYPES),),
    "airliner_position": (
        _enum_check("status", AIRLINER_STATUSES),
        Check("range", "altitude", "altitude < 20000"),
        *COORDINATE_CHECKS,
    ),
}


def get_table_checks(table: str) -> list[Check]:
    """Return a table's checks in evaluation order: required, enum, range, coordinates, times."""
    required_cols = (*TABLES[table].key, *TABLES[table].required)
    return [
        Check("required", column, f"{column} IS NOT NULL") for column in required_cols
    ] + [*_VALUE_CHECKS.get(table, ())]


def passes_checks_sql(checks: list[Check]) -> str:
    """Build a SQL predicate for rows that pass all checks, in a form that supports Parquet predicate pushdown."""
    return " AND ".join(
        (
            check.holds
            if check.rule == "required"
            else f"({check.column} IS NULL OR {check.holds})"
        )
        for check in checks
    )


def first_violation_sql(table: str) -> str:
    """Build a SQL expression for the name of the first rule a row violates, or null if the row is valid."""
    return (
        "CASE "
        + " ".join(
            f"WHEN NOT ({check.holds}) THEN '{check.rule}'"
            for check in get_table_checks(table)
        )
        + " END"
    )


def row_key_sql(table: str) -> str:
    """Build a SQL expression for a row's key as a slash-separated string, or null if any key column is null."""
    return " || '/' || ".join(f"string({column})" for column in TABLES[table].key)


def find_violations(df: DataFrame, checks: list[Check], row_key_expr: str) -> DataFrame:
    """Return one row of ``row_key``, ``column_name`` and ``rule`` for each check that an input row fails."""
    violations_sql = ", ".join(
        f"IF(NOT ({check.holds}), named_struct('column_name', '{check.column}', 'rule', '{check.rule}'), NULL)"
        for check in checks
    )
    invalid_rows = df.where(" OR ".join(f"NOT ({check.holds})" for check in checks))
    return invalid_rows.selectExpr(
        f"{row_key_expr} AS row_key", f"inline(array_compact(array({violations_sql})))"
    )

"""Position history storage: one row per airliner and timestamp, partitioned by date.

``position`` holds the reports accepted so far, plus rows generated by jobs. Where a status rule has been applied,
``reported_status`` preserves the original status. ``position_quarantine`` holds the quarantined reports. Every job
that writes to these tables first ingests any feed reports that are not yet in either of them.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema import TABLES
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Draft

POSITION_TABLE = "position"
QUARANTINE_TABLE = "position_quarantine"

# Outcomes of valid reports quarantined by the status rules. These reports still count as airliner positions.
REJECTED = "rejected"
OUT_OF_ORDER = "out_of_order"
IS_UNAPPLIED = f"outcome IN ('{REJECTED}', '{OUT_OF_ORDER}')"

_PARTITION_COLUMN = "position_date"


def store_positions(
    draft: Draft, positions: DataFrame, table: str = POSITION_TABLE
) -> None:
    """Append positions, filling missing report columns (such as the id of a job-generated row) with null."""
    draft.append(
        table, _rebalance_by_date(positions, "date(time)"), [_PARTITION_COLUMN]
    )


def store_or_quarantine(draft: Draft, judged: DataFrame) -> None:
    """Append positions with a null ``outcome`` to the history table and the rest to the quarantine table."""
    rebalanced_df = _rebalance_by_date(judged, "IF(outcome IS NULL, date(time), NULL)")
    draft.split(
        rebalanced_df,
        "outcome IS NULL",
        POSITION_TABLE,
        QUARANTINE_TABLE,
        [_PARTITION_COLUMN],
    )
    draft.hide(POSITION_TABLE, "outcome")


def read_recorded_positions(db: Database) -> DataFrame | None:
    """Union the history and quarantine tables, distinguished by ``outcome``. Return None before the first load."""
    if POSITION_TABLE not in db:
        return None
    history = db[POSITION_TABLE].selectExpr("*", "string(NULL) AS outcome")
    return (
        history.unionByName(db[QUARANTINE_TABLE], allowMissingColumns=True)
        if QUARANTINE_TABLE in db
        else history
    )


def get_unrecorded_reports(db: Database) -> DataFrame:
    """Return the feed reports that are in neither the history nor the quarantine table."""
    recorded = read_recorded_positions(db)
    return (
        db.airliner_position
        if recorded is None
        else db.airliner_position.join(recorded, "report_id", "left_anti")
    )


def get_original_reports(db: Database) -> DataFrame:
    """Return the history and unapplied reports in the feed's schema, with their originally reported status."""
    tables = [
        db[POSITION_TABLE],
        *([db[QUARANTINE_TABLE].where(IS_UNAPPLIED)] if QUARANTINE_TABLE in db else []),
    ]
    reports = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    if "reported_status" in reports.columns:
        reports = reports.withColumn("status", F.coalesce("reported_status", "status"))
    return reports.select(*TABLES["airliner_position"].columns)


def _rebalance_by_date(df: DataFrame, date_expr: str) -> DataFrame:
    """Add missing report columns and rebalance by date to avoid small files. Skewed dates are split across tasks."""
    columns = TABLES["airliner_position"].columns
    null_cols = {
        name: F.expr(f"CAST(NULL AS {dtype})")
        for name, dtype in columns.items()
        if name not in df.columns
    }
    return df.withColumns(null_cols | {_PARTITION_COLUMN: F.expr(date_expr)}).hint(
        "rebalance", _PARTITION_COLUMN
    )

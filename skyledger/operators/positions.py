"""Build each airliner's position history from the raw position feed.

A report is *valid* if it passes the row-level checks. The *deduplicated* (or *kept*) positions are the first valid
report to arrive for each airliner and time. Such a position is *fresh* if none with a later time arrived before it.
The *reference time*, which analytical reports treat as "now", is the latest time of any valid position report.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import literal_list_sql
from skyledger.functions.times import period_index_sql
from skyledger.operators.joins import Lookup, as_of_join, salted_join, union_by_name
from skyledger.operators.ordered import (
    SLICE,
    with_sliced_running_aggregates,
    collapse_runs,
    slice_by_time,
    with_previous,
    with_running_aggregates,
)
from skyledger.operators.rules import (
    get_table_checks,
    first_violation_sql,
    passes_checks_sql,
)
from skyledger.operators.sizing import deal_out, estimate_partitions
from skyledger.schema import AIRLINER_STATUSES, TABLES, TIMESTAMP_TYPE
from skyledger.session import materialize, materialize_and_measure
from skyledger.sources.database import Database
from skyledger.sources.position_table import (
    OUT_OF_ORDER,
    POSITION_TABLE,
    QUARANTINE_TABLE,
    get_original_reports,
)

POSITION_KEY = ["airliner_id", "time"]
REPORT_COLUMNS = list(TABLES["airliner_position"].columns)
IS_VALID = passes_checks_sql(get_table_checks("airliner_position"))

# A task that both sorts and deduplicates reports holds each one in a sort buffer and in two wider hash tables.
_SORT_AGGREGATE_HEADROOM = 4


def deduplicate_positions(valid_reports: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the valid report with the lowest ``report_id`` for each airliner and time.

    Rows with the same ``report_id`` are identical, so each column can be aggregated independently and unused ones
    are pruned. The status is encoded as an integer, because a string would turn the hash aggregate into a sort.
    ``partition_cols`` are columns derived from airliner and time by which the input is already partitioned.
    """
    keys = [*POSITION_KEY, *partition_cols]
    statuses = f"array{literal_list_sql(AIRLINER_STATUSES)}"
    # A stored row that did not come from a feed has no id and is the only row for its key.
    arrival_order = "coalesce(report_id, 0)"
    agg_exprs = {
        column: f"min_by({column}, {arrival_order})"
        for column in valid_reports.columns
        if column not in keys
    }
    agg_exprs["report_id"] = "min(report_id)"
    agg_exprs["status"] = (
        f"element_at({statuses}, min_by(int(array_position({statuses}, status)), {arrival_order}))"
    )
    return valid_reports.groupBy(keys).agg(
        *(F.expr(f"{expr} AS {column}") for column, expr in agg_exprs.items())
    )


def deduplicate_reports(feed: DataFrame, tasks: int) -> DataFrame:
    """Deduplicate reports by ``report_id``, counting each report's ``deliveries``."""
    agg_exprs = (
        F.expr(f"first({column}) AS {column}")
        for column in feed.columns
        if column != "report_id"
    )
    return (
        deal_out(feed, tasks, "report_id")
        .groupBy("report_id")
        .agg(*agg_exprs, F.count("*").alias("deliveries"))
    )


def get_invalid_reports(feed: DataFrame) -> DataFrame:
    """Return the distinct reports that fail a row-level check, with the first failed check as ``outcome``."""
    violation_expr = first_violation_sql("airliner_position")
    return (
        feed.where(f"NOT ({IS_VALID})")
        .distinct()
        .selectExpr("*", f"{violation_expr} AS outcome")
    )


def get_valid_positions(db: Database) -> DataFrame:
    """Return the valid reports, possibly with duplicates. Read the loaded history if present, otherwise the feed."""
    return (
        get_original_reports(db)
        if POSITION_TABLE in db
        else db.airliner_position.where(IS_VALID)
    )


def get_known_positions(db: Database) -> DataFrame:
    """Return the valid reports from both the loaded history and the current feed, including duplicates."""
    feed = db.airliner_position.where(IS_VALID)
    return (
        union_by_name([feed, get_original_reports(db)])
        if POSITION_TABLE in db
        else feed
    )


def estimate_position_partitions(db: Database) -> int:
    """Estimate the shuffle partitions for all positions. Invalid reports count too, so no feed column is read."""
    return estimate_partitions(
        get_original_reports(db) if POSITION_TABLE in db else db.airliner_position
    )


def get_deduplicated_positions(db: Database) -> DataFrame:
    """Return one position per airliner and time. A loaded history is shuffled only if it has out-of-order reports."""
    valid_reports = get_valid_positions(db)
    return (
        deduplicate_positions(
            deal_out(valid_reports, estimate_position_partitions(db), *POSITION_KEY)
        )
        if _may_have_duplicates(db)
        else valid_reports
    )


def _may_have_duplicates(db: Database) -> bool:
    has_out_of_order = (
        QUARANTINE_TABLE in db
        and not db[QUARANTINE_TABLE].where(f"outcome = '{OUT_OF_ORDER}'").isEmpty()
    )
    return POSITION_TABLE not in db or has_out_of_order


def kept_positions_where(db: Database, condition: str) -> DataFrame:
    """Return the deduplicated positions that match a highly selective condition.

    Only the matching reports and those that share their keys are shuffled.
    """
    valid_reports = get_valid_positions(db)
    matching_keys = Lookup(
        valid_reports.where(condition).select(POSITION_KEY).distinct(), *POSITION_KEY
    )
    return deduplicate_positions(
        matching_keys.attach(valid_reports, "report_id", "left_semi")
    ).where(condition)


def get_reference_time(db: Database, as_of: str | None = None) -> Column:
    """Return the latest time of any valid position as a scalar subquery, or null if there are no positions.

    If given, ``as_of`` is used instead. It needs no scan, and filters derived from it can be pushed down.
    """
    return (
        F.lit(as_of).cast(TIMESTAMP_TYPE)
        if as_of
        else get_valid_positions(db).agg(F.max("time")).scalar()
    )


def get_latest_reports(valid_reports: DataFrame, *group_cols: str) -> DataFrame:
    """Return each airliner's latest report in one pass, breaking ties by lowest ``report_id``. Supports streaming."""
    keys = ["airliner_id", *group_cols]
    value_cols = ", ".join(
        column for column in valid_reports.columns if column not in keys
    )
    latest = F.expr(f"max_by(struct({value_cols}), struct(time, ~report_id)) AS latest")
    return valid_reports.groupBy(keys).agg(latest).select(*keys, "latest.*")


def get_current_positions(db: Database, *columns: str) -> DataFrame:
    """Return each airliner's latest position with its time, status and the additional ``columns``.

    Finding the latest times first lets both passes use hash aggregates; aggregating whole rows would sort the feed.
    """
    valid_reports = get_valid_positions(db).select(
        "airliner_id", "report_id", "time", "status", *columns
    )
    latest_times = Lookup(
        valid_reports.groupBy("airliner_id").agg(F.max("time").alias("time")),
        *POSITION_KEY,
    )
    return deduplicate_positions(
        latest_times.attach(valid_reports, "report_id", "left_semi")
    ).select(valid_reports.columns)


def with_previous_position(deduplicated: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the airliner's preceding position."""
    return with_previous(
        slice_by_time(deduplicated), ["airliner_id"], ["time"], columns
    )


def with_last_position(
    events: DataFrame, valid_reports: DataFrame, *columns: str
) -> DataFrame:
    """Add ``seen_at`` and ``columns`` from the airliner's latest deduplicated position at or before each ``time``.

    That position is either in the row's own time slice or the last of an earlier one, so no others are shuffled.
    """
    valid_reports = valid_reports.select(*POSITION_KEY, "report_id", "status", *columns)
    event_slices = Lookup(
        slice_by_time(events).select("airliner_id", SLICE).distinct(),
        "airliner_id",
        SLICE,
    )
    same_slice_positions = event_slices.attach(
        slice_by_time(deduplicate_positions(valid_reports)), "time", "left_semi"
    )
    candidates = union_by_name(
        [same_slice_positions, get_latest_reports(slice_by_time(valid_reports), SLICE)]
    )
    history = materialize(
        candidates.selectExpr("airliner_id", "time AS seen_at", *columns)
    )
    return as_of_join(events, history, ["airliner_id"], "time", "seen_at")


def with_nearest_position(
    events: DataFrame, valid_reports: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add ``fix_time`` and the coordinates of the deduplicated position nearest to each row's ``time``.

    The position must be within ``tolerance_seconds``, and ties go to the earlier one. Only positions in the short
    time slices around the rows are shuffled.
    """
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    slice_seconds = 2 * tolerance_seconds + 1
    keys = ["airliner_id"]
    boundary_slices = ", ".join(
        period_index_sql(f"time {sign} {tolerance}", slice_seconds) for sign in "-+"
    )
    event_slices = Lookup(
        events.selectExpr(
            *keys, f"explode(array({boundary_slices})) AS {SLICE}"
        ).distinct(),
        *keys,
        SLICE,
    )
    positions = deduplicate_positions(
        event_slices.attach(
            slice_by_time(valid_reports, seconds=slice_seconds), "time", "left_semi"
        )
    )
    positions = materialize(
        positions.selectExpr(
            *POSITION_KEY, "struct(time AS fix_time, latitude, longitude) AS fix"
        )
    )
    timeline = slice_by_time(
        union_by_name(
            [events, positions.selectExpr("*", "fix AS before", "fix AS after")]
        )
    )
    timeline = materialize(
        with_running_aggregates(timeline, keys, ["time", F.desc("fix")], before=F.max)
    )
    filled_timeline = with_running_aggregates(
        slice_by_time(timeline, newest_first=True), keys, [F.desc("time")], after=F.min
    )
    nearest_expr = "IF(before IS NULL OR after.fix_time - time < time - before.fix_time, after, before)"
    return (
        filled_timeline.where("fix IS NULL")
        .withColumn("fix", F.expr(nearest_expr))
        .withColumn(
            "fix", F.expr(f"IF(abs(fix.fix_time - time) <= {tolerance}, fix, NULL)")
        )
        .select(*events.columns, "fix.*")
    )


def with_freshness(valid_reports: DataFrame, condition: str = "true") -> DataFrame:
    """Return the deduplicated positions that match ``condition``, with an ``is_fresh`` flag.

    A position is fresh if it arrived first among the airliner's reports at or after its time. Reports are shuffled
    once. Non-matching reports affect only deduplication and freshness, so their values are nulled before the shuffle.
    """
    flagged = valid_reports.selectExpr("*", f"({condition}) IS TRUE AS is_wanted")
    required_cols = ["report_id", *POSITION_KEY, "status", "is_wanted"]
    value_exprs = (
        f"IF(is_wanted, {column}, NULL) AS {column}"
        for column in valid_reports.columns
        if column not in required_cols
    )
    sliced = slice_by_time(
        flagged.selectExpr("report_id AS first_arrival", *required_cols, *value_exprs),
        newest_first=True,
    )
    agg_exprs = [
        F.min("first_arrival").alias("first_arrival"),
        F.expr("count(*) + 1 AS size"),
    ]
    slice_summary, row_count = materialize_and_measure(
        sliced.groupBy("airliner_id", SLICE).agg(*agg_exprs), "sum(size)"
    )
    tasks = estimate_partitions(
        valid_reports, _SORT_AGGREGATE_HEADROOM * (row_count or 0)
    )
    slice_summary = deal_out(slice_summary, tasks, "airliner_id")
    order_by = [F.desc("time"), F.asc_nulls_last("report_id")]
    running_aggs = with_sliced_running_aggregates(
        sliced, ["airliner_id"], order_by, slice_summary, tasks, first_arrival=F.min
    )
    deduplicated = deduplicate_positions(running_aggs, SLICE).where("is_wanted")
    return deduplicated.selectExpr(
        *valid_reports.columns, "report_id = first_arrival AS is_fresh"
    )


class ReportStats(NamedTuple):
    """Each airliner's ``first_arrival`` per time slice, and the minimum and maximum report id.

    ``size`` is the number of rows to shuffle: the reports plus one carry-in row per slice.
    """

    slices: DataFrame
    size: int
    id_range: tuple[int | None, int | None]


def compute_report_stats(reports: DataFrame) -> ReportStats:
    """Compute the statistics needed before shuffling the reports, in a single pass."""
    agg_exprs = [
        "count(*) + 1 AS size",
        "min(report_id) AS lowest",
        "max(report_id) AS highest",
    ]
    by_slice = _slice_arrivals(reports).groupBy("airliner_id", SLICE)
    slices = by_slice.agg(
        F.min("first_arrival").alias("first_arrival"), *map(F.expr, agg_exprs)
    )
    slices, (row_count, min_id, max_id) = materialize_and_measure(
        slices, "array(sum(size), min(lowest), max(highest))"
    )
    return ReportStats(
        slices.select("airliner_id", SLICE, "first_arrival"),
        row_count or 0,
        (min_id, max_id),
    )


def _slice_arrivals(reports: DataFrame) -> DataFrame:
    """Slice reports by time, with a null ``first_arrival`` for invalid ones so they do not affect freshness.

    Reports without a time are sliced by ``received_at``, so they do not all end up in one task.
    """
    flagged = reports.selectExpr(
        "*", f"{IS_VALID} AS is_valid", "IF(is_valid, report_id, NULL) AS first_arrival"
    )
    return slice_by_time(flagged, "coalesce(time, received_at)", newest_first=True)


def classify_arrivals(
    reports: DataFrame, stats: ReportStats, prior_positions: list[DataFrame], tasks: int
) -> DataFrame:
    """Deduplicate valid reports and add ``is_fresh`` in one shuffle. All invalid reports are kept, with a null flag.

    ``prior_positions`` holds airliners and times received before all of ``reports``, which also affect freshness.
    """
    prior_markers = [
        df.selectExpr(*POSITION_KEY, "true AS is_overtaken") for df in prior_positions
    ]
    prior_markers = [slice_by_time(df, newest_first=True) for df in prior_markers]
    sliced, slice_summary = (
        union_by_name([df.selectExpr("*", "false AS is_overtaken"), *prior_markers])
        for df in (_slice_arrivals(reports), stats.slices)
    )
    slice_summary = deal_out(slice_summary, tasks, "airliner_id")
    order_by = [F.desc("time"), F.asc_nulls_first("report_id")]
    running_aggs = with_sliced_running_aggregates(
        sliced,
        ["airliner_id"],
        order_by,
        slice_summary,
        tasks,
        first_arrival=F.min,
        is_overtaken=F.max,
    )
    valid_first_window = Window.partitionBy("airliner_id", SLICE).orderBy(
        *order_by, F.asc_nulls_last("is_fresh")
    )
    return (
        running_aggs.where("is_valid IS NOT NULL")
        .withColumn(
            "is_fresh",
            F.expr(
                "IF(is_valid, report_id = first_arrival AND NOT is_overtaken, NULL)"
            ),
        )
        .withColumn(
            "is_copy",
            F.lag("report_id").over(valid_first_window).eqNullSafe(F.col("report_id")),
        )
        .where("NOT is_copy OR is_fresh IS NULL")
        .select(*reports.columns, "is_fresh")
    )


def compute_status_runs(deduplicated: DataFrame, tasks: int | None = None) -> DataFrame:
    """Return each airliner's runs of the same status, with ``start``, ``end`` (null if ongoing) and ``size``."""
    return collapse_runs(
        _repartition_by_slice(deduplicated, tasks),
        ["airliner_id"],
        "time",
        "status",
        tasks,
    )


def get_status_history(db: Database, tasks: int) -> DataFrame:
    """Like ``compute_status_runs``, for all positions. Deduplication and run detection share one shuffle."""
    valid_reports = _repartition_by_slice(get_valid_positions(db), tasks)
    return collapse_runs(
        (
            deduplicate_positions(valid_reports, SLICE)
            if _may_have_duplicates(db)
            else valid_reports
        ),
        ["airliner_id"],
        "time",
        "status",
        tasks,
    )


def _repartition_by_slice(positions: DataFrame, tasks: int | None) -> DataFrame:
    return deal_out(slice_by_time(positions), tasks, "airliner_id", SLICE)


def get_current_status_runs(db: Database, status: str) -> DataFrame:
    """Return the airliners currently in ``status``, with the run's ``start`` and the reference time as ``now``.

    One aggregate finds the airliners that last reported this status, and only their reports are shuffled. The run
    consists of all positions after the last one with a different status, so no sort is needed.
    """
    valid_reports = get_valid_positions(db).select("report_id", *POSITION_KEY, "status")
    has_status = f"status = '{status}'"
    agg_exprs = [
        F.max("time").alias("last"),
        F.expr(f"max(IF({has_status}, time, NULL)) AS last_in_status"),
    ]
    latest_times = materialize(valid_reports.groupBy("airliner_id").agg(*agg_exprs))
    candidates = Lookup(
        latest_times.where("last = last_in_status").select("airliner_id"), "airliner_id"
    )
    deduplicated = deduplicate_positions(
        candidates.attach(valid_reports, "time", "left_semi")
    )
    last_other_times = deduplicated.groupBy("airliner_id").agg(
        F.expr(f"max(IF({has_status}, NULL, time)) AS last_other")
    )
    return (
        salted_join(deduplicated, last_other_times, ["airliner_id"], "time", "inner")
        .groupBy("airliner_id")
        .agg(
            F.expr(
                f"min(IF({has_status} AND (time > last_other) IS NOT FALSE, time, NULL)) AS start"
            )
        )
        .where("start IS NOT NULL")
        .withColumn("now", latest_times.agg(F.max("last")).scalar())
    )

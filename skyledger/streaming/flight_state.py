"""Streaming jobs that apply the status rules and raise alerts for overdue inspections."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.flights import IS_OPEN, get_flights_with_routes
from skyledger.operators.inspections import OVERDUE_HOURS
from skyledger.operators.joins import Lookup, union_by_name
from skyledger.operators.positions import (
    IS_VALID,
    POSITION_KEY,
    REPORT_COLUMNS,
    get_invalid_reports,
    compute_report_stats,
    compute_status_runs,
)
from skyledger.operators.replay import approach_zones, replay
from skyledger.operators.sizing import deal_out, estimate_partitions
from skyledger.operators.spatial import Vicinities
from skyledger.operators.status_rules import (
    APPROACH_COLUMNS,
    OUTCOME_IF_REJECTED,
    apply_approach_rule,
    free_airstrips,
    stamp_flights,
    stored_flights_lookup,
)
from skyledger.schema import ACTUAL_TIMES, TABLES, WAITING
from skyledger.session import materialize
from skyledger.sources.flight_table import store_flights, read_open_flights
from skyledger.sources.position_table import (
    OUT_OF_ORDER,
    POSITION_TABLE,
    QUARANTINE_TABLE,
    store_or_quarantine,
)
from skyledger.sources.warehouse import Draft, Folder, Source
from skyledger.streaming.feed_job import DEFAULT_DELIVERIES, LAST_FIX_TABLE, FeedJob


class ApproachMarker(FeedJob):
    """Appends every valid report to ``marked_position`` with the approach rule applied, and logs ``status_change``."""

    @cached_property
    def destinations(self) -> Lookup:
        return stored_flights_lookup(self.warehouse.base, *APPROACH_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        marked_df = apply_approach_rule(
            self.destinations.attach(stream.where(IS_VALID), "time")
        )
        return marked_df.selectExpr(
            *REPORT_COLUMNS,
            "approach_flight_id AS flight_id",
            "distance_km",
            "reported_status",
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        marked_df = self.without_redeliveries(batch, draft, "marked_position")
        changes_df = marked_df.where("status != reported_status")
        changes_df = changes_df.select(
            "report_id", *POSITION_KEY, "flight_id", "distance_km", "reported_status"
        )
        num_partitions = estimate_partitions(batch)
        draft.append(
            "marked_position",
            deal_out(marked_df, num_partitions, "report_id").distinct(),
        )
        draft.append(
            "status_change",
            deal_out(changes_df, num_partitions, "report_id").distinct(),
        )

    def result(self) -> DataFrame:
        return self.warehouse.read("status_change")


class FlightState(FeedJob):
    """Applies all status rules to new reports, maintaining ``position``, ``flight``, ``airstrip`` and ``flight_event``.

    Invalid, rejected and out-of-order reports go to ``position_quarantine``; ``repair_late_positions`` reprocesses
    the late ones. Open flights are the job's state, and the only section of ``flight`` that a batch rewrites.
    """

    @cached_property
    def routes(self) -> DataFrame:
        return materialize(get_flights_with_routes(self.warehouse.base).where(IS_OPEN))

    @cached_property
    def zones(self) -> Vicinities:
        return approach_zones(self.warehouse.base.airport)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        db = self.warehouse.db
        if "flight" in self.warehouse:
            actual_times_df = read_open_flights(self.warehouse).select(
                "flight_id", *ACTUAL_TIMES
            )
            flights_df = materialize(
                self.routes.drop(*ACTUAL_TIMES).join(actual_times_df, "flight_id")
            )
        else:
            draft.replace("flight", db.flight.where(f"NOT {IS_OPEN}"))
            flights_df = self.routes

        stats = compute_report_stats(batch)
        new_df = self.without_redeliveries(
            batch, draft, POSITION_TABLE, QUARANTINE_TABLE, id_range=stats.id_range
        )
        if new_df is not batch:
            new_df = materialize(new_df)
            stats = compute_report_stats(new_df)
        num_partitions = estimate_partitions(new_df, stats.size)
        incoming_df = self.arrivals(
            new_df, stats, draft, num_partitions, *REPORT_COLUMNS
        )
        fresh_df = incoming_df.where("is_fresh").drop("is_fresh")
        late_or_invalid_df = materialize(
            incoming_df.where("is_fresh IS NOT TRUE").drop("is_fresh")
        )
        evaluated_df = materialize(
            replay(fresh_df, flights_df, self.zones, tasks=num_partitions)
        )
        outcome_dfs = [
            evaluated_df.selectExpr("*", OUTCOME_IF_REJECTED),
            late_or_invalid_df.where(IS_VALID).selectExpr(
                "*", f"'{OUT_OF_ORDER}' AS outcome"
            ),
            get_invalid_reports(late_or_invalid_df),
        ]
        store_or_quarantine(draft, union_by_name(outcome_dfs))

        event_columns = [*POSITION_KEY, "event", "flight_id"]
        events_df = materialize(
            evaluated_df.where("event IS NOT NULL").select(
                *event_columns, "airstrip_id"
            )
        )
        draft.append("flight_event", events_df.select(event_columns))
        draft.replace("airstrip", free_airstrips(db.airstrip, events_df))
        store_flights(
            draft,
            materialize(
                stamp_flights(flights_df.select(*TABLES["flight"].columns), events_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.read("flight_event")


class OverdueAlerts(FeedJob):
    """Maintains ``overdue_alert``. Uses the feed's latest event time, so waits grow even if an airliner stops reporting."""

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        fresh_df = self.fresh_positions(batch, draft).select(*POSITION_KEY, "status")
        statuses_df = union_by_name([fresh_df, *self.stored("ongoing_wait")])
        runs_df = compute_status_runs(statuses_df, estimate_partitions(fresh_df)).where(
            f"status = '{WAITING}'"
        )
        waits_df = materialize(
            runs_df.selectExpr(
                "airliner_id", "start AS waiting_since", "end AS ended_at"
            )
        )
        ongoing_df = waits_df.where("ended_at IS NULL")
        deadline = F.expr(f"waiting_since + INTERVAL {OVERDUE_HOURS} HOURS")
        max_event_time = draft.read(LAST_FIX_TABLE).agg(F.max("time")).scalar()
        draft.append("overdue_alert", waits_df.where(deadline < F.col("ended_at")))
        draft.append(
            "overdue_alert", ongoing_df.where(deadline < max_event_time), section="open"
        )
        wait_starts_df = ongoing_df.selectExpr(
            "airliner_id", "waiting_since AS time", f"'{WAITING}' AS status"
        )
        draft.replace("ongoing_wait", wait_starts_df)

    def result(self) -> DataFrame:
        return self.warehouse.read("overdue_alert")


def stream_approach(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Relabel live positions within 20 km of the destination as ready to land, and return the change log."""
    return ApproachMarker(spark, source, output).backfill(deliveries)


def stream_flight_state(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Update actual flight times and free airstrips as positions arrive; return takeoffs, landings and rejections."""
    return FlightState(spark, source, output).backfill(deliveries)


def stream_overdue_alerts(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Raise an alert when an airliner waits more than 12 hours for a mechanic, and close it when the wait ends."""
    return OverdueAlerts(spark, source, output).backfill(deliveries)

"""Streaming jobs for air traffic control: airspace visits, traffic counts and controller requests."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.text import literal_list_sql
from skyledger.functions.times import MINUTE, floor_time
from skyledger.operators import controllers
from skyledger.operators.flights import IS_OPEN
from skyledger.operators.joins import union_by_name
from skyledger.operators.ordered import collapse_runs, slice_by_time
from skyledger.operators.positions import IS_VALID, POSITION_KEY, with_previous_position
from skyledger.operators.requests import requests_of
from skyledger.operators.spatial import Airspaces
from skyledger.schema import AIRBORNE_STATUSES, READY_TO_LAND
from skyledger.session import (
    TASK_ROWS,
    materialize,
    materialize_and_measure,
    get_int_setting,
)
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Draft, Folder, Source
from skyledger.streaming.feed_job import DEFAULT_DELIVERIES, LAST_FIX_TABLE, FeedJob

TRAFFIC_WINDOW = 10 * MINUTE
IS_TIMELY = "received_at <= time + INTERVAL 1 HOUR"

_WINDOW_DATE = "date(window_start)"
_OPEN_LINKS_TABLE = "open_flight_employee"


class _AirspaceJob(FeedJob):
    @cached_property
    def airspaces(self) -> Airspaces:
        return Airspaces(self.warehouse.base.airport)


class AirspaceVisits(_AirspaceJob):
    """Maintains ``airspace_visit`` and appends a ``controller_request`` whenever a visit begins."""

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        keys = ["airliner_id", "airport_id"]
        coords = ["latitude", "longitude"]
        fixes = union_by_name(
            [
                self.fresh_positions(batch, draft).selectExpr("*", "true AS is_new"),
                *self.stored(LAST_FIX_TABLE),
            ]
        )
        steps = with_previous_position(
            fixes.select(*POSITION_KEY, *coords, "is_new"), *coords
        ).where("is_new")
        open_visits = self.stored("airspace_visit", "open")
        # A step is inside the airspaces containing its end point, and exits those containing only its start point.
        matches = self.airspaces.around(_explode_step_endpoints(steps), "probe_").where(
            f"inside OR NOT {Airspaces.holds_sql('')}"
        )
        presence = [
            matches.select(*keys, "time", "inside"),
            *(
                df.selectExpr(*keys, "entry_time AS time", "true AS inside")
                for df in open_visits
            ),
        ]
        runs = collapse_runs(
            slice_by_time(union_by_name(presence)), keys, "time", "inside"
        ).where("inside")
        runs = runs.selectExpr(
            *keys, "start AS entry_time", "end AS exit_time", "size AS positions"
        )
        # An open visit already counts as one row in its run, so subtract one from its stored position count.
        prior_visits = (
            df.withColumn("positions", F.expr("positions - 1")) for df in open_visits
        )
        aggs = [
            "max(exit_time) AS exit_time",
            "sum(positions) AS positions",
            "count(*) = 1 AS is_new",
        ]
        visits = materialize(
            union_by_name([runs, *prior_visits])
            .groupBy(*keys, "entry_time")
            .agg(*map(F.expr, aggs))
        )

        draft.append(
            "controller_request",
            visits.where("is_new").selectExpr(*keys, "entry_time AS requested_at"),
        )
        draft.append(
            "airspace_visit", visits.where("exit_time IS NOT NULL").drop("is_new")
        )
        draft.append(
            "airspace_visit",
            visits.where("exit_time IS NULL").drop("is_new"),
            section="open",
        )

    def result(self) -> DataFrame:
        return self.warehouse.read("airspace_visit")


def _explode_step_endpoints(steps: DataFrame) -> DataFrame:
    """Explode each step into two probe rows: its end point (``inside`` true) and its start point (``inside`` false).

    Coordinates are cast to double once here, rather than in every term of every distance calculation.
    """
    coords_df = steps.selectExpr(
        *POSITION_KEY,
        *(f"double({axis}) AS {axis}" for axis in ("latitude", "longitude")),
        *(
            f"double(previous.{axis}) AS start_{axis}"
            for axis in ("latitude", "longitude")
        ),
    )
    endpoints_expr = (
        "stack(2, true, latitude, longitude, false, start_latitude, start_longitude)"
    )
    return coords_df.selectExpr(
        "*", f"{endpoints_expr} AS (inside, probe_latitude, probe_longitude)"
    )


class AirspaceTraffic(_AirspaceJob):
    """Maintains ``airspace_traffic``. Reports that arrive more than an hour late are routed to ``late_position``.

    ``sighting`` stores the airliners already counted in each window, to prevent double counting.
    ``airspace_traffic`` and ``sighting`` have one section per date; a batch reads and overwrites only its own dates.
    """

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        valid_df = batch.where(IS_VALID)
        late_df = valid_df.where(f"NOT {IS_TIMELY}").distinct()
        draft.append(
            "late_position", self.without_redeliveries(late_df, draft, "late_position")
        )

        window_keys = ["airport_id", "window_start"]
        airborne_df = valid_df.where(
            f"{IS_TIMELY} AND status IN {literal_list_sql(AIRBORNE_STATUSES)}"
        )
        airborne_df = airborne_df.withColumn(
            "window_start", floor_time("time", TRAFFIC_WINDOW)
        )
        landing_expr = f"explode(IF(status = '{READY_TO_LAND}', array(false, true), array(false))) AS as_landing"
        sightings = (
            self.airspaces.around(airborne_df)
            .selectExpr(*window_keys, "airliner_id", landing_expr)
            .distinct()
        )
        sightings, dates = materialize_and_measure(
            sightings, f"collect_set(string({_WINDOW_DATE}))"
        )
        prior_sightings = self.stored_sections("sighting", dates)
        for prior_df in prior_sightings:
            sightings = sightings.join(prior_df, sightings.columns, "left_anti")
        draft.replace_sections(
            "sighting", union_by_name([sightings, *prior_sightings]), _WINDOW_DATE
        )

        counts = [
            F.expr("count_if(NOT as_landing) AS airliners"),
            F.expr("count_if(as_landing) AS landing_airliners"),
        ]
        traffic = (
            draft.read_sections("sighting", dates).groupBy(window_keys).agg(*counts)
        )
        draft.replace_sections("airspace_traffic", traffic, _WINDOW_DATE)

    def result(self) -> DataFrame:
        return self.warehouse.read("airspace_traffic")


class ControllerRequests(FeedJob):
    """Processes controller requests and maintains ``flight_employee``, ``controller_load`` and ``controller_outcome``.

    Flight-employee links for open flights are also bucketed by flight, so a batch reads only the buckets it needs.
    """

    feed = "service_request"

    @cached_property
    def open_flights(self) -> DataFrame:
        """The open flights. Only these can be assigned a controller, so batches need not scan the full history."""
        return materialize(self.warehouse.base.flight.where(IS_OPEN))

    def _bucket_sql(self, draft: Draft) -> str:
        """Return the SQL for a flight's bucket. The first batch writes the existing links to task-sized buckets."""
        if _OPEN_LINKS_TABLE in draft:
            return draft.marks["link_bucket"]
        open_links = self.warehouse.base.flight_employee.join(
            self.open_flights, "flight_id", "left_semi"
        )
        open_links, link_count = materialize_and_measure(open_links, "count(*)")
        bucket_expr = f"pmod(hash(flight_id), {link_count // get_int_setting(self.warehouse.spark, TASK_ROWS) + 1})"
        draft.replace_sections(_OPEN_LINKS_TABLE, open_links, bucket_expr)
        draft.marks["link_bucket"] = bucket_expr
        return bucket_expr

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        requests = requests_of(
            self.without_redeliveries(batch, draft, "controller_outcome"),
            "assign_controller",
        )
        bucket_expr = self._bucket_sql(draft)
        flight_requests = controllers.with_active_flight(
            requests, self.open_flights, "request_id"
        )
        buckets = (
            flight_requests.where("flight_id IS NOT NULL")
            .selectExpr(f"collect_set({bucket_expr})")
            .first()[0]
        )
        links = draft.read_sections(_OPEN_LINKS_TABLE, buckets)
        db = self.warehouse.base | Database.of(
            flight=self.open_flights, flight_employee=links
        )
        keys = ["employee_id", "airport_id"]
        if "controller_load" in self.warehouse:
            loads = self.warehouse.read("controller_load")
        else:
            loads = materialize(
                controllers.controller_loads(self.warehouse.base).select(
                    *keys, "pending_flights"
                )
            )
        processed_requests = controllers.serve_requests(
            db, requests, ["request_id"], loads
        )
        outcomes = materialize(
            processed_requests.selectExpr("*", f"{controllers.MESSAGE} AS message")
        )
        updated_loads = outcomes.where("outcome = 'assigned'").selectExpr(
            *keys, "load_after AS pending_flights"
        )
        max_load = F.max("pending_flights").alias("pending_flights")
        draft.append("controller_outcome", outcomes)
        draft.append("flight_employee", controllers.new_links(outcomes))
        draft.replace(
            "controller_load",
            union_by_name([loads, updated_loads]).groupBy(keys).agg(max_load),
        )
        draft.replace_sections(
            _OPEN_LINKS_TABLE,
            union_by_name([links, controllers.new_links(outcomes)]),
            bucket_expr,
        )

    def result(self) -> DataFrame:
        assignments = self.warehouse.read("controller_outcome").where(
            "outcome = 'assigned'"
        )
        return assignments.select(
            "request_id", "flight_id", "employee_id", "load_after"
        )


def stream_airspace_visits(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Track when each airliner enters and exits each airport's airspace as new positions arrive."""
    return AirspaceVisits(spark, source, output).backfill(deliveries)


def stream_airspace_traffic(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Count airborne and landing airliners in each airport's airspace per ten-minute tumbling window."""
    return AirspaceTraffic(spark, source, output).backfill(deliveries)


def stream_assign_controllers(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Assign controllers as requests arrive, and return each new assignment with the controller's resulting load."""
    return ControllerRequests(spark, source, output).backfill(deliveries)

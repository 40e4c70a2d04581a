"""Run a streaming job on a directory of incoming feed files."""

import os

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.feeds import read_feed
from skyledger.sources.warehouse import Folder, Source
from skyledger.streaming.airspace import (
    AirspaceTraffic,
    AirspaceVisits,
    ControllerRequests,
)
from skyledger.streaming.flight_state import ApproachMarker, FlightState, OverdueAlerts
from skyledger.streaming.positions import CurrentPositions, PositionDeduplicator

FEED_JOBS = {
    "unique_positions": PositionDeduplicator,
    "current_position": CurrentPositions,
    "approach": ApproachMarker,
    "flight_state": FlightState,
    "overdue_alerts": OverdueAlerts,
    "airspace_visits": AirspaceVisits,
    "airspace_traffic": AirspaceTraffic,
    "assign_controllers": ControllerRequests,
}


def follow_feed(
    spark: SparkSession,
    name: str,
    source: Source,
    input_dir: Folder,
    output: Folder,
    interval: str | None = None,
) -> DataFrame:
    """Run the named streaming job, such as flight_state, on Parquet files arriving in ``input_dir``.

    With a trigger interval such as "30 seconds", run until stopped. Otherwise, process the new files and return.
    """
    job = FEED_JOBS[name](spark, source, output)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    job.start(
        read_feed(spark, job.feed, os.fspath(input_dir)), **trigger
    ).awaitTermination()
    return job.result()

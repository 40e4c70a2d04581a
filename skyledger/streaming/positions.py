"""Streaming jobs that maintain the position history and each airliner's latest position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import union_by_name
from skyledger.operators.positions import (
    IS_VALID,
    POSITION_KEY,
    deduplicate_positions,
    get_invalid_reports,
    get_latest_reports,
)
from skyledger.sources.position_table import (
    POSITION_TABLE,
    QUARANTINE_TABLE,
    store_or_quarantine,
)
from skyledger.sources.warehouse import Draft, Folder, Source
from skyledger.streaming.feed_job import DEFAULT_DELIVERIES, FeedJob

_REPORT_VALUE_COLUMNS = ("latitude", "longitude", "altitude", "velocity", "status")


class PositionDeduplicator(FeedJob):
    """Appends the first valid report per airliner and time to ``position``, and quarantines invalid reports.

    Deduplicates against the table itself, so reports can arrive arbitrarily late. Only the batch's dates are read.
    """

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        valid_df = batch.where(IS_VALID)
        deduped_df = deduplicate_positions(valid_df)
        for history_df in self.stored(POSITION_TABLE):
            dates = valid_df.agg(F.collect_set(F.expr("date(time)"))).first()[0]
            existing_df = history_df.where(history_df.position_date.isin(dates)).join(
                deduped_df, POSITION_KEY, "left_semi"
            )
            deduped_df = deduped_df.join(existing_df, POSITION_KEY, "left_anti")
        invalid_df = self.without_redeliveries(
            get_invalid_reports(batch), draft, QUARANTINE_TABLE
        )
        store_or_quarantine(draft, union_by_name([deduped_df, invalid_df]))

    def result(self) -> DataFrame:
        return self.warehouse.read(POSITION_TABLE).select(
            *POSITION_KEY, "report_id", *_REPORT_VALUE_COLUMNS
        )


class CurrentPositions(FeedJob):
    """Maintains ``current_position``. The streaming aggregation emits only the airliners present in each batch."""

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_reports(
            stream.where(IS_VALID).select(
                "airliner_id", "report_id", "time", *_REPORT_VALUE_COLUMNS
            )
        )

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        draft.replace(
            "current_position",
            get_latest_reports(
                union_by_name([batch, *self.stored("current_position")])
            ),
        )

    def result(self) -> DataFrame:
        return self.warehouse.read("current_position")


def stream_unique_positions(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Validate the position feed as a stream and store one row per airliner and time."""
    return PositionDeduplicator(spark, source, output).backfill(deliveries)


def stream_current_position(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Maintain a table of each airliner's latest position and status as reports arrive."""
    return CurrentPositions(spark, source, output).backfill(deliveries)

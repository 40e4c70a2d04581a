"""Base class for streaming jobs, which commit one warehouse version per micro-batch.

A micro-batch usually updates several tables, and must do so atomically. A job therefore stores its output and state
in one warehouse and commits them with the batch id, so a batch that Spark replays after a failure is skipped.

The jobs use no watermark: reports can arrive days late or with incorrect timestamps, and none may be dropped.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.joins import union_by_name
from skyledger.operators.positions import (
    IS_VALID,
    POSITION_KEY,
    ReportStats,
    classify_arrivals,
    get_latest_reports,
    compute_report_stats,
)
from skyledger.operators.sizing import estimate_partitions
from skyledger.schema import TABLES
from skyledger.session import materialize
from skyledger.sources.feeds import replay_archive, read_feed
from skyledger.sources.warehouse import Draft, Folder, Source, Warehouse

DEFAULT_DELIVERIES = 2
LAST_FIX_TABLE = "last_fix"


class FeedJob(ABC):
    """A streaming job over a feed whose ids increase in arrival order. Each job needs its own output directory."""

    feed = "airliner_position"
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, source: Source, output: Folder | None = None
    ):
        self.warehouse = Warehouse(spark, output, source)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, draft: Draft) -> None:
        """Write a micro-batch's changes to ``draft``. ``self.warehouse`` still reflects the state before the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch idempotently, skipping it if it was already committed."""
        if batch_id > self.warehouse.marks.get("batch_id", -1):
            with self.warehouse.update(batch_id=batch_id) as draft:
                draft.merge_small_parts()
                self.apply(batch, draft)

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query, resuming from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.commit)
        )
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/checkpoint"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def backfill(self, deliveries: int = DEFAULT_DELIVERIES) -> DataFrame:
        """Replay the source's archived feed through the job in ``deliveries`` micro-batches and return the result."""
        input_dir = f"{self.warehouse.root}/inbox"
        for _ in replay_archive(self.warehouse, self.feed, input_dir, deliveries):
            self.start(
                read_feed(self.warehouse.spark, self.feed, input_dir), availableNow=True
            ).awaitTermination()
        return self.result()

    def stored(self, name: str, section: str | None = None) -> list[DataFrame]:
        """Return a stored table as a one-element list for ``union_by_name``, or an empty list if not yet written."""
        return [self.warehouse.read(name, section)] if name in self.warehouse else []

    def stored_sections(self, name: str, sections: list) -> list[DataFrame]:
        """Like ``stored``, but read only the given sections."""
        return (
            [self.warehouse.read_sections(name, sections)]
            if name in self.warehouse
            else []
        )

    def without_redeliveries(
        self,
        batch: DataFrame,
        draft: Draft,
        *tables: str,
        id_range: tuple | None = None,
    ) -> DataFrame:
        """Deduplicate the batch by id and drop rows whose id already exists in any of ``tables``.

        If the batch's ids all exceed the highest id seen so far, it is returned unchanged and the tables are not read.
        Pass the batch's minimum and maximum id as ``id_range`` to avoid an extra scan.
        """
        key = TABLES[self.feed].key[0]
        min_id, max_id = id_range or batch.agg(F.min(key), F.max(key)).first()
        high_water_mark = draft.marks.get("highest_id")
        if min_id is None:
            return batch
        draft.marks["highest_id"] = (
            max_id if high_water_mark is None else max(high_water_mark, max_id)
        )
        if high_water_mark is None or min_id > high_water_mark:
            return batch
        seen_ids = union_by_name(
            self.warehouse.read(name).select(key) for name in tables
        ).where(f"{key} >= {min_id}")
        return (
            batch.dropDuplicates([key])
            .join(seen_ids, key, "left_anti")
            .select(batch.columns)
        )

    def fresh_positions(
        self, batch: DataFrame, draft: Draft, *columns: str
    ) -> DataFrame:
        """Return the batch's valid, in-order reports with the extra ``columns``, and update ``last_fix``."""
        valid_df = batch.where(IS_VALID)
        stats = compute_report_stats(valid_df)
        arrivals = self.arrivals(
            valid_df, stats, draft, estimate_partitions(valid_df, stats.size), *columns
        )
        return arrivals.where("is_fresh").drop("is_fresh")

    def arrivals(
        self,
        batch: DataFrame,
        stats: ReportStats,
        draft: Draft,
        tasks: int,
        *columns: str,
    ) -> DataFrame:
        """Return the ``classify_arrivals`` output with ``columns`` and ``is_fresh``, and update ``last_fix``."""
        fix_cols = ["report_id", *POSITION_KEY, "latitude", "longitude", "status"]
        classified_df = classify_arrivals(
            batch, stats, self.stored(LAST_FIX_TABLE), tasks
        )
        classified_df = materialize(
            classified_df.select(*dict.fromkeys([*fix_cols, *columns]), "is_fresh")
        )
        draft.replace(
            LAST_FIX_TABLE,
            get_latest_reports(
                union_by_name(
                    [
                        classified_df.where("is_fresh").select(fix_cols),
                        *self.stored(LAST_FIX_TABLE),
                    ]
                )
            ),
        )
        return classified_df

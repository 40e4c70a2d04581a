"""Inbound feeds as streams of Parquet files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import TABLES, to_ddl
from skyledger.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, feed: str, input_dir: str) -> DataFrame:
    """Read a feed as a stream with its declared schema, discovering files recursively under ``input_dir``."""
    return (
        spark.readStream.schema(to_ddl(TABLES[feed].columns))
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def replay_archive(
    warehouse: Warehouse, feed: str, input_dir: str, deliveries: int
) -> Iterator[int]:
    """Replay the source's archived feed into ``input_dir`` in arrival order, yielding after each delivery.

    Deliveries are id ranges of roughly equal size, each written in parallel. The range boundaries are persisted in
    the warehouse, so an interrupted run resumes from the first incomplete delivery.
    """
    archive = warehouse.base[feed]
    key = TABLES[feed].key[0]
    if "delivery_cuts" not in warehouse.marks:
        probabilities = [index / deliveries for index in range(1, deliveries + 1)]
        quantiles = archive.agg(
            F.percentile_approx(key, probabilities, 100 * deliveries)
        ).first()[0]
        with warehouse.update() as draft:
            draft.marks["delivery_cuts"] = sorted(set((quantiles or [])[:-1]))
    bounds = warehouse.marks["delivery_cuts"]
    ranges = zip(
        ["true", *(f"{key} > {low}" for low in bounds)],
        [*(f"{key} <= {high}" for high in bounds), "true"],
    )
    for index, (lower_filter, upper_filter) in enumerate(ranges):
        delivery_dir = f"{input_dir}/delivery-{index:06d}"
        is_pending = not warehouse.files.exists(f"{delivery_dir}/_SUCCESS")
        if is_pending:
            archive.where(f"{lower_filter} AND {upper_filter}").write.mode(
                "append"
            ).parquet(delivery_dir)
        if is_pending or index == len(bounds):
            yield index

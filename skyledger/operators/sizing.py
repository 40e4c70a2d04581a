"""Shuffle partition sizing based on row counts.

Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count. Position reports
are ten times larger in a sort or hash table than on disk, so the stages that buffer them are sized by row count.
"""

import math

from pyspark.sql import DataFrame

from skyledger.session import SHUFFLE_ROWS, get_int_setting


def estimate_partitions(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the number of partitions needed at ``spark.skyledger.shuffleRows`` rows each, at least one per core.

    Triggers a count unless ``row_count`` is provided.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_int_setting(spark, SHUFFLE_ROWS)),
    )


def deal_out(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, or leave partitioning to Spark if ``tasks`` is None.

    After repartitioning, an aggregation, window or join on these keys needs no additional shuffle.
    """
    return rows if tasks is None else rows.repartition(tasks, *keys)

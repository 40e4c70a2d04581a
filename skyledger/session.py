"""SparkSession setup, library configuration, and shared storage for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_ROWS = "spark.skyledger.broadcastRows"
SALT_BUCKETS = "spark.skyledger.salts"
SHUFFLE_ROWS = "spark.skyledger.shuffleRows"
SLICE_SECONDS = "spark.skyledger.sliceSeconds"
TASK_ROWS = "spark.skyledger.taskRows"

_DEFAULTS = {
    BROADCAST_ROWS: 500_000,
    SALT_BUCKETS: 4,
    SHUFFLE_ROWS: 250_000,
    SLICE_SECONDS: 3_600,
    TASK_ROWS: 250_000,
}
_CONCURRENT_ACTIONS = 8

_BROADCAST_THRESHOLDS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
_SMALL_BROADCAST_CONF = dict.fromkeys(_BROADCAST_THRESHOLDS, 256 * 1024) | {
    BROADCAST_ROWS: 100_000
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. The jobs also run on any other session, in any time zone."""
    default_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("skyledger").config(
        map=default_conf | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_int_setting(spark: SparkSession, key: str) -> int:
    """Return an integer library setting, or its default if unset."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the broadcast thresholds for a block that runs many concurrent joins. Lower values are kept.

    Spark estimates a table by its compressed size, but builds a hash table ten times larger on the driver. The
    thresholds apply per join, so dozens of joins that each stay below them can still exhaust driver memory.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _SMALL_BROADCAST_CONF}
    fallback_conf = (
        dict.fromkeys(_BROADCAST_THRESHOLDS, spark.conf.get(_BROADCAST_THRESHOLDS[0]))
        | _DEFAULTS
    )
    try:
        for key, limit in _SMALL_BROADCAST_CONF.items():
            spark.conf.set(
                key,
                min(limit, _parse_size(str(original_conf[key] or fallback_conf[key]))),
            )
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_size(text: str) -> int:
    """Parse a size string such as "-1", "256k" or "10MB" into an integer."""
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", text.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"Set {CHECKPOINT_DIR} to a folder that all executors share.")
    return tempfile.mkdtemp(prefix="skyledger-")


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/skyledger-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is not recomputed on reuse and survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_to_disk(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back, for use in iterative joins.

    A checkpoint retains its plan's size estimate, and joins multiply estimates, so the estimate would grow to several
    times as many digits on every iteration. Reading from files resets it to the actual size.
    """
    spark = rows.sparkSession
    temp_path = new_temp_path(spark)
    rows.write.parquet(temp_path)
    return spark.read.schema(rows.schema).parquet(temp_path)


def materialize_and_measure(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and evaluate an aggregate expression over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.expr(agg_expr).alias("value"))
    )
    return materialized_df, observation.get["value"]


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function that runs independent Spark actions concurrently.

    On exit, wait for all submitted actions and raise if any of them failed.
    """
    futures = []
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
        for future in futures:
            future.result()

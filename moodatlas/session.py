"""Spark session creation, configuration and parallelism helpers."""

import pickle
import re
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

BROADCAST_BYTES_KEY = "spark.moodatlas.maxBroadcastBytes"
ROWS_PER_TASK_KEY = "spark.moodatlas.maxRowsPerTask"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Defaults for sessions created by this library. Results do not depend on any of these.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "moodatlas", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast, in bytes; larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task receives in one batch; larger tables are split first."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def get_compute_partitions(spark: SparkSession) -> int:
    """Return the partition count for small, compute-heavy inputs that AQE would coalesce into one task.

    The count is capped at the available cores only in local mode, as a cluster may still be scaling up.
    """
    num_partitions = get_shuffle_partitions(spark)
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition input across all cores ahead of expensive work if the scan has too few partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def broadcast_by_value(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size with its class, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)

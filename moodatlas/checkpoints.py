"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from moodatlas.functions.sql import named
from moodatlas.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure that checkpoints use one.

    Only a local session falls back on a temporary folder: on a cluster the other machines could
    not read it.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodatlas-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for use as a default output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if set, otherwise a :func:`new_run_dir` path, logged so users can find it."""
    if output_dir:
        return output_dir
    run_dir = new_run_dir(spark, prefix)
    logging.getLogger(__name__).warning(
        "No output path was given; writing to %s", run_dir
    )
    return run_dir


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` and return the checkpointed DataFrame."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def checkpoint_with_metrics(
    table: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``table`` and evaluate the given SQL aggregates over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(table.observe(observation, *named(**aggregates)))
    return checkpointed_df, observation.get

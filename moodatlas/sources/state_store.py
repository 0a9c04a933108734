"""Score storage partitioned by state, so single-state models benefit from partition pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, substring, upper

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import named
from moodatlas.sources.folders import create_writer
from moodatlas.sources.tables import SCHEMAS


def write_by_state(scores: DataFrame, path: str) -> None:
    """Write all scores partitioned by uppercase state, overwriting previous output.

    Range partitioning by state and ID keeps small states in one or two files and spreads large ones across tasks.
    """
    normalised_scores = scores.select(
        "score_id", *named(state="upper(state)", score=finite_or_null("score"))
    )
    partitioned_scores = normalised_scores.repartitionByRange(
        "state", "score_id"
    ).withColumn("shelf", _state_partition_key(col("state")))
    create_writer(partitioned_scores, path, overwrite=True).partitionBy(
        "shelf"
    ).parquet(path)


def read_states(spark: SparkSession, path: str, states: Sequence[str]) -> DataFrame:
    """Read scores for the given states using a case-insensitive exact match."""
    state_names = [upper(lit(state)) for state in states]
    return (
        spark.read.schema(f"{SCHEMAS['scores']}, shelf string")
        .parquet(path)
        .where(
            col("shelf").isin([_state_partition_key(name) for name in state_names])
            & col("state").isin(state_names)
        )
        .drop("shelf")
    )


def _state_partition_key(state: Column) -> Column:
    """Build a short ASCII partition key that is valid on any file system. Similar state names may collide."""
    return concat(lit("s"), regexp_replace(substring(state, 1, 40), "[^A-Z0-9]", "_"))

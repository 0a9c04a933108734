"""Helpers for reading file streams and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from moodatlas.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from moodatlas.sources.tables import SCHEMAS


def read_file_stream(
    spark: SparkSession,
    source: str,
    table_name: str,
    files_per_batch: int | None,
    as_text: bool = False,
) -> DataFrame:
    """Stream Parquet files with the standard schema for ``table_name``, or text files as a ``line`` column."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (
        reader.text(source).toDF("line")
        if as_text
        else reader.schema(SCHEMAS[table_name]).parquet(source)
    )


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    follow: bool,
    partitions: int | None = None,
) -> None:
    """Run a streaming query from its checkpoint until it catches up, or indefinitely with ``follow``.

    Every state store partition is committed on every micro-batch, so queries with little state
    should set ``partitions`` below the session's shuffle partition count.
    """
    writer = writer.option("checkpointLocation", f"{output}/_progress")
    session_partitions = get_shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, partitions or session_partitions)
    try:
        query = (writer if follow else writer.trigger(availableNow=True)).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, session_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()

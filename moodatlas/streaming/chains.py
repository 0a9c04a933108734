"""Streaming diagnostics for MCMC sampler output."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import named
from moodatlas.jobs.diagnostics import SERIES_KEYS
from moodatlas.operators.moments import moment_columns
from moodatlas.session import get_compute_partitions
from moodatlas.sources.versions import KeyedTable
from moodatlas.streaming.files import read_file_stream, run

_PROGRESS_SCHEMA = (
    "fit_id bigint, param string, chain int, last_iter bigint, n bigint, n_bad bigint,"
    " mean double, sd double, stuck boolean"
)


def monitor_chains(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int | None = None,
    follow: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Track each chain's progress, invalid draw count, mean and standard deviation, and flag stuck chains."""
    progress_df = (
        read_file_stream(spark, source, "draws", files_per_batch)
        .select(*SERIES_KEYS, "iter", *named(value=finite_or_null("value")))
        .groupBy(*SERIES_KEYS)
        .agg(
            *named(last_iter="max(iter)", n_bad="count_if(value IS NULL)"),
            *moment_columns("value"),
        )
        .select(
            *SERIES_KEYS,
            "last_iter",
            "n",
            "n_bad",
            "mean",
            "sd",
            *named(stuck="n >= 2 AND min_value = max_value"),
        )
    )
    table = KeyedTable(
        spark, output, _PROGRESS_SCHEMA, SERIES_KEYS, recency="n + n_bad"
    )
    writer = progress_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    run(spark, writer, output, follow, partitions or get_compute_partitions(spark))
    return table.read()

"""Streaming jobs for score lines."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named
from moodatlas.operators.moments import compute_moments
from moodatlas.operators.regions import with_happy_rank
from moodatlas.sources.scores import (
    decode_quoted_scores,
    decode_scores,
    read_score_metadata,
)
from moodatlas.sources.versions import VersionedTable
from moodatlas.streaming.files import read_file_stream, run

_RANKING_SCHEMA = "state string, n bigint, avg_sent double, sd double, happy_rank int"


def live_ranking(
    spark: SparkSession,
    source: str,
    output: str,
    as_text: bool = False,
    files_per_batch: int | None = None,
    follow: bool = False,
    partitions: int = 2,
    quoted: bool | None = None,
) -> DataFrame:
    """Publish the ranking of the happiest states after every micro-batch of score lines.

    ``quoted`` selects the line format; by default it is true if the source has a metadata file.
    """
    if quoted is None:
        quoted = read_score_metadata(spark, source) is not None
    decode = decode_quoted_scores if quoted else decode_scores
    scores_df = decode(
        read_file_stream(spark, source, "score_lines", files_per_batch, as_text)
    )
    stats_df = compute_moments(scores_df, "score", ["state"]).select(
        "state", "n", *named(avg_sent="mean"), "sd"
    )
    table = get_ranking_versions(spark, output)

    def publish_ranking(batch_df: DataFrame, batch_id: int) -> None:
        table.write_batch(with_happy_rank(batch_df), batch_id)

    run(
        spark,
        stats_df.writeStream.outputMode("complete").foreachBatch(publish_ranking),
        output,
        follow,
        partitions,
    )
    return table.latest()


def get_ranking_versions(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of :func:`live_ranking`, with one version per micro-batch."""
    return VersionedTable(spark, f"{output}/rankings", _RANKING_SCHEMA)

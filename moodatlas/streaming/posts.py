"""Streaming jobs for posts. The gazetteer and lexicon are prepared once, at query startup."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.functions.sql import named
from moodatlas.functions.times import utc_hour
from moodatlas.jobs.scoring import read_scorer
from moodatlas.session import ensure_parallelism
from moodatlas.sources.posts import filter_geotagged, parse_valid_posts
from moodatlas.sources.versions import KeyedTable, VersionedTable
from moodatlas.streaming.files import read_file_stream, run

_SCORED_SCHEMA = "post_id bigint, state string, score double"
_HOURLY_SCHEMA = "state string, hour_start timestamp, n bigint, avg_sent double"
_CURRENT_SCHEMA = "post_id bigint, received_at timestamp, state string, score double"


def score_feed(
    spark: SparkSession,
    source: str,
    places: str,
    lexicon: str,
    output: str,
    as_text: bool = False,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score raw post lines as they arrive, appending each exactly once to ``output/scores``."""
    lines_df = read_file_stream(spark, source, "post_lines", files_per_batch, as_text)
    scorer = read_scorer(spark, places, lexicon)
    table = get_scored_feed_versions(spark, output, as_text)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score(parse_valid_posts(ensure_parallelism(batch_df)))
        table.write_batch(
            scored_df.select(
                *batch_df.drop("line").columns, "post_id", "state", "score"
            ),
            batch_id,
        )

    run(spark, lines_df.writeStream.foreachBatch(append_batch), output, follow)
    return table.read(table.finished())


def get_scored_feed_versions(
    spark: SparkSession, output: str, as_text: bool = False
) -> VersionedTable:
    """Return the output table of :func:`score_feed`, with one version per micro-batch."""
    return VersionedTable(
        spark,
        f"{output}/scores",
        ("" if as_text else "line_id bigint, ") + _SCORED_SCHEMA,
    )


def hourly_sentiment(
    spark: SparkSession,
    source: str,
    places: str,
    lexicon: str,
    output: str,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each state's mean score per UTC hour of post creation, including late-arriving posts.

    There is no watermark, because it would drop late posts. Each micro-batch is scored at the session's
    full parallelism and merged with the stored hourly aggregates; only changed rows are upserted.
    """
    scorer = read_scorer(spark, places, lexicon)
    key_cols = ["state", "hour_start"]
    table = KeyedTable(spark, output, _HOURLY_SCHEMA, key_cols, recency="n")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = (
            scorer.score(filter_geotagged(ensure_parallelism(batch_df)))
            .groupBy("state", *named(hour_start=utc_hour("created_at")))
            .agg(*named(n="count(*)", avg_sent="avg(score)", changed="true"))
        )
        merged_df = (
            hourly_df.unionByName(table.read(), allowMissingColumns=True)
            .groupBy(*key_cols)
            .agg(
                *named(
                    n="sum(n)",
                    avg_sent="sum(n * avg_sent) / sum(n)",
                    changed="bool_or(changed)",
                )
            )
        )
        table.upsert(merged_df.where("changed").drop("changed"), batch_id)

    run(
        spark,
        read_file_stream(
            spark, source, "posts", files_per_batch
        ).writeStream.foreachBatch(merge_batch),
        output,
        follow,
    )
    return table.read()


def current_posts(
    spark: SparkSession,
    source: str,
    places: str,
    lexicon: str,
    output: str,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain one scored row per post from its latest record, even if records arrive out of order.

    State and score are null if that record has no text or is not located in a state.
    """
    scorer = read_scorer(spark, places, lexicon)
    table = KeyedTable(
        spark, output, _CURRENT_SCHEMA, ["post_id"], recency="received_at"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = scorer.score(filter_geotagged(batch_df)).select(
            "post_id", "received_at", "state", "score"
        )
        # Add an unscored fallback for every record. Nulls sort lowest, so a scored row wins deduplication.
        candidates_df = scored_df.unionByName(
            batch_df.select("post_id", "received_at"), allowMissingColumns=True
        )
        table.upsert(table.newest(candidates_df), batch_id)

    posts_df = read_file_stream(spark, source, "posts", files_per_batch)
    run(spark, posts_df.writeStream.foreachBatch(upsert_batch), output, follow)
    return table.read()

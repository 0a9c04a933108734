"""Ingestion and export: parsing raw lines, reconciling line counts and writing scores.

If no output path is given, a new one in the cluster's shared directory is used and logged.
Rerunning with the same path requires ``overwrite``, which only replaces previous output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodatlas.checkpoints import resolve_output_dir
from moodatlas.functions.sql import named
from moodatlas.operators.nearest_place import Gazetteer
from moodatlas.operators.post_scoring import HOME_COUNTRY
from moodatlas.plans.inputs import EXAMPLE_STATES
from moodatlas.session import ensure_parallelism
from moodatlas.sources.folders import create_writer
from moodatlas.sources.posts import REJECTION_REASONS, decode_posts
from moodatlas.sources.scores import (
    decode_scores,
    read_score_csv,
    rejected_scores,
    write_score_csv,
)
from moodatlas.sources.state_store import read_states, write_by_state
from moodatlas.sources.tables import load

OUTCOMES = (*REJECTION_REASONS, "abroad", "no_state", "scored")


def parse_post_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse the raw feed into typed posts and quarantine invalid lines, unchanged, with a rejection reason.

    The feed is parsed once and written to ``output``, partitioned into ``kind=accepted`` and ``kind=quarantined``.
    """
    output = resolve_output_dir(spark, output, "decoded-posts")
    decoded = decode_posts(ensure_parallelism(load(spark, data_dir, "post_lines")))
    classified = decoded.withColumns(
        {
            "line": expr("if(status = 'ok', NULL, line)"),
            "kind": expr("if(status = 'ok', 'accepted', 'quarantined')"),
        }
    )
    create_writer(classified, output, overwrite).partitionBy("kind").parquet(output)
    return spark.read.schema(classified.schema).parquet(output).drop("line", "kind")


def parse_score_lines(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse unquoted ``state,score`` lines, allowing commas in state names, and quarantine invalid lines."""
    lines = load(spark, data_dir, "score_lines")
    quarantine = resolve_output_dir(spark, quarantine, "rejected-scores")
    create_writer(rejected_scores(lines), quarantine, overwrite).parquet(quarantine)
    return decode_scores(lines).drop("line")


def post_line_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines dropped at each stage of the scoring pipeline and those that are scored."""
    # Keep rejected lines, with placeholder coordinates, so that the feed is parsed only once.
    lines = decode_posts(
        ensure_parallelism(load(spark, data_dir, "post_lines"))
    ).select("status", *named(lat="coalesce(lat, 0)", lon="coalesce(lon, 0)"))
    outcome_expr = f"""CASE WHEN status != 'ok' THEN status WHEN cc != '{HOME_COUNTRY}' THEN 'abroad'
        WHEN admin1 IS NULL THEN 'no_state' ELSE 'scored' END"""
    stack_args = ", ".join(
        f"'{name}', {stage}, {name}" for stage, name in enumerate(OUTCOMES, 1)
    )
    return (
        Gazetteer(load(spark, data_dir, "places"))
        .match(lines)
        .select(*named(outcome=outcome_expr))
        .agg(
            *named(
                total="count(*)",
                **{name: f"count_if(outcome = '{name}')" for name in OUTCOMES},
            )
        )
        .select(
            "total",
            expr(f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, stage, n)"),
        )
        .select("outcome", "stage", "n", *named(share="try_divide(n, total)"))
    )


def scores_csv_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Export the scores as headerless CSV files, then read them back and return the result."""
    output = resolve_output_dir(spark, output, "scores-csv")
    scores = load(spark, data_dir, "scores").withColumn(
        "state", expr("nullif(state, '')")
    )
    write_score_csv(scores, output, overwrite)
    return read_score_csv(spark, output)


def state_score_store(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = EXAMPLE_STATES,
    store: str | None = None,
) -> DataFrame:
    """Write the scores partitioned by state, then read only the partitions for ``states``."""
    store = resolve_output_dir(spark, store, "scores-by-state")
    write_by_state(load(spark, data_dir, "scores"), store)
    return read_states(spark, store, states)

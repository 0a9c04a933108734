"""Incrementally update the per-state moments used as model inputs, without rereading earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from moodatlas.operators.moments import merge_moments, compute_moments
from moodatlas.sources.tables import read_table
from moodatlas.sources.versions import VersionedTable

_SCHEMA = (
    "state string, n bigint, mean double, sd double, min_value double, max_value double"
)


def merge_load(
    spark: SparkSession, scores: str, store: str, load_id: str | None = None
) -> DataFrame:
    """Merge one Parquet load of scores into the stored per-state moments and return the result.

    The merge is idempotent: a load is identified by ``load_id`` (its path by default) and skipped if
    already applied. Each merge commits a new version with the list of applied loads, so an
    interrupted merge leaves the last committed version current. Run one merge at a time per store.
    """
    load_id = load_id or scores
    moments_table = VersionedTable(spark, store, _SCHEMA)
    latest_version = moments_table.finished()[-1:]
    applied_load_ids = (
        moments_table.note(latest_version[0])["loads"] if latest_version else []
    )
    if load_id not in applied_load_ids:
        scores_df = read_table(spark, scores, "scores").withColumn(
            "state", upper("state")
        )
        state_moments = compute_moments(scores_df, "score", ["state"])
        if latest_version:
            state_moments = merge_moments(
                moments_table.read(latest_version).unionByName(state_moments), ["state"]
            )
        moments_table.write(
            len(applied_load_ids), state_moments, loads=[*applied_load_ids, load_id]
        )
    return moments_table.latest().withColumnsRenamed(
        {"min_value": "min_score", "max_value": "max_score"}
    )

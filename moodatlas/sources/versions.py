"""Versioned tables stored as numbered Parquet directories that are immutable once committed.

Readers only see committed versions, and an interrupted write cannot corrupt them.
Superseded versions and failed attempts are left in place for the operator's retention policy.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from moodatlas.sources.folders import Folder

_METADATA_FILE = "_version.json"
_COMPACTION_RATIO = 0.25


class VersionedTable:
    """A table stored as numbered versions. A version is committed once its metadata file is written."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def finished(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        versions = sorted(
            int(path.split("/")[-2])
            for path in self._folder.find(f"*/{_METADATA_FILE}")
        )
        return (
            versions[:-1] if versions and self.note(versions[-1]) is None else versions
        )

    def note(self, version: int) -> dict | None:
        """Return a version's metadata, or None if it is not committed."""
        return self._folder.read_note(f"{version}/{_METADATA_FILE}")

    def write(self, version: int, df: DataFrame, **metadata: object) -> None:
        """Write a version. Each attempt uses its own directory, and the metadata points to the committed one."""
        attempt_dir = f"{version}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder.path}/{attempt_dir}")
        self._folder.write_note(
            f"{version}/{_METADATA_FILE}", {**metadata, "folder": attempt_dir}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as version ``batch_id``, unless that version is already committed."""
        if self.note(batch_id) is None:
            self.write(batch_id, batch_df)
        else:
            # Evaluate the replayed batch anyway: Spark commits streaming state as a side effect.
            batch_df.write.format("noop").mode("append").save()

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the given committed versions.

        A single listing finds their directories. Metadata is read only if a failed attempt left an extra one.
        """
        if not versions:
            return self._spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{self._schema}>>))"
            )
        attempts = defaultdict(list)
        for path in self._folder.find("*/[0-9a-f]*"):
            version, attempt_id = path.split("/")[-2:]
            attempts[version].append(f"{version}/{attempt_id}")
        data_dirs = (
            attempts[v][0] if len(attempts[v]) == 1 else self.note(v)["folder"]
            for v in map(str, versions)
        )
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder.path}/{name}" for name in data_dirs)
        )

    def latest(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        return self.read(self.finished()[-1:])


class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``recency`` for each ``key``.

    Each batch of changes is stored separately, so upsert cost scales with the batch rather than the
    table. Every ``compact_every`` batches, pending changes are compacted into a new snapshot if they
    reach a quarter of the current snapshot's row count. This bounds write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        recency: str,
        compact_every: int = 32,
    ):
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._key = list(key)
        self._recency = recency
        self._compact_every = compact_every

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or update rows from a micro-batch. Idempotent for a given ``batch_id``."""
        self._changes.write_batch(batch_df, batch_id)
        if (batch_id + 1) % self._compact_every == 0:
            snapshot_ids, change_ids = self._in_force()
            n_changes = self._changes.read(change_ids).count()
            n_snapshot = self._snapshots.read(snapshot_ids).count()
            if change_ids and n_changes >= _COMPACTION_RATIO * n_snapshot:
                self._snapshots.write(change_ids[-1], self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Snapshot rows whose keys have no pending changes skip deduplication."""
        snapshot_ids, change_ids = self._in_force()
        if not change_ids:
            return self._snapshots.read(snapshot_ids)
        changes_df = self._changes.read(change_ids)
        if not snapshot_ids:
            return self.newest(changes_df)
        snapshot_df = self._snapshots.read(snapshot_ids).withColumn(
            "_key", struct(*self._key)
        )
        changed_keys_df = changes_df.select(struct(*self._key).alias("_key")).distinct()
        matched_df, unchanged_df = (
            snapshot_df.join(changed_keys_df, "_key", how).drop("_key")
            for how in ("semi", "anti")
        )
        return unchanged_df.unionByName(self.newest(changes_df.unionByName(matched_df)))

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Ties go to the greatest non-key values, with nulls ordered lowest."""
        value_cols = [name for name in df.columns if name not in self._key]
        latest_row = F.max(
            struct(expr(self._recency).alias("_recency"), *value_cols)
        ).alias("_newest")
        return (
            df.groupBy(*self._key)
            .agg(latest_row)
            .select("*", "_newest.*")
            .select(*df.columns)
        )

    def _in_force(self) -> tuple[list[int], list[int]]:
        """Return the version numbers of the latest snapshot, if any, and of the changes committed after it."""
        snapshot_ids = self._snapshots.finished()[-1:]
        return snapshot_ids, [
            v for v in self._changes.finished() if v > max(snapshot_ids, default=-1)
        ]

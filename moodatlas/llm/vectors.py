"""Validation, deduplication and exact cosine similarity for embedding columns."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.sql import INFINITY, named, quoted
from moodatlas.llm.frames import BloomFilter, bounded_sample
from moodatlas.operators.joins import join_salted

_CONTENT_KEY = "struct(size(vector) AS length, label, xxhash64(vector) AS low, xxhash64(1, vector) AS high)"


class VectorCounts(NamedTuple):
    """Counts of distinct vectors of a given dimension, in total and for the most frequent label."""

    rows: int
    largest_label: int


@dataclass(frozen=True)
class Vectors:
    """Embeddings deduplicated within each label, keeping the smallest key of each group of equal vectors.

    ``keys`` contains every ``id``. ``distinct`` holds the ``id``, ``label``, ``vector`` and number of
    ``copies`` for each group, and ``sizes`` counts the groups by dimension. If there are duplicates,
    ``others`` maps each duplicate ``id`` to its group's canonical ID, ``first``.
    """

    keys: DataFrame
    distinct: DataFrame
    others: DataFrame | None
    sizes: dict[int, VectorCounts]

    def __len__(self) -> int:
        return sum(counts.rows for counts in self.sizes.values())

    @classmethod
    def of(
        cls, source_df: DataFrame, key: str, vector: str, label: str | None = None
    ) -> "Vectors":
        """Validate and deduplicate the embeddings in ``source_df``.

        Rows with a null key are dropped. Rows with a null label or an invalid vector appear only in ``keys``.
        If a key has several valid vectors, one is chosen deterministically.

        Vectors are compared by 128-bit hash, so only duplicate vectors and those with a duplicate key
        are shuffled. The rest are read from ``source_df`` on demand.
        """
        group = f"string({quoted(label)})" if label else "''"
        df = source_df.select(
            *named(id=f"bigint({quoted(key)})", label=group, vector=quoted(vector))
        ).dropna(subset="id")
        is_valid = f"label IS NOT NULL AND {is_valid_vector('vector')}"
        keys_df, metrics = checkpoint_with_metrics(
            df.select("id", *named(content=f"if({is_valid}, {_CONTENT_KEY}, NULL)"))
            .groupBy("id")
            .agg(*named(content="max(content)", rows="count(content)")),
            usable_rows="coalesce(sum(rows), 0)",
        )
        valid_keys_df = keys_df.where("rows > 0")
        valid_df = df.where(is_valid).select("*", *named(copies="1L"))
        groups_df = valid_keys_df.groupBy("content").agg(
            *named(first="min(id)", copies="count(*)")
        )
        label_counts_df = groups_df.groupBy("content.length", "content.label").count()
        totals = (
            label_counts_df.groupBy("length")
            .agg(*named(rows="sum(count)", largest="max(count)"))
            .collect()
        )
        sizes = {
            dimension: VectorCounts(*counts) for dimension, *counts in sorted(totals)
        }
        if metrics["usable_rows"] == sum(counts.rows for counts in sizes.values()):
            return cls(keys_df.select("id"), valid_df, None, sizes)

        joined_df = join_salted(
            valid_keys_df, checkpoint(groups_df.where("copies > 1")), "content", "left"
        )
        duplicates_df = checkpoint(
            joined_df.where("rows > 1 OR copies > 1").select("id", "first", "copies")
        )
        bloom_filter = BloomFilter(duplicates_df, "id")
        deduped_df = checkpoint(
            bloom_filter.doubtful(valid_df)
            .groupBy("id")
            .agg(*named(row=f"max_by(struct(label, vector), {_CONTENT_KEY})"))
            .join(duplicates_df.hint("merge"), "id", "left")
            .where("first IS NULL OR first = id")
            .select("id", "row.*", *named(copies="coalesce(copies, 1)"))
        )
        id_mapping_df = duplicates_df.where("first != id").select("id", "first")
        return cls(
            keys_df.select("id"),
            bloom_filter.clear(valid_df).union(deduped_df),
            id_mapping_df,
            sizes,
        )

    def sample(
        self, size: int, seed: int, max_elements: int = 1 << 24
    ) -> dict[int, np.ndarray]:
        """Sample up to ``size`` vectors in total and return them L2-normalised, grouped by dimension.

        The sample holds at most ``max_elements`` values unless it consists of a single vector.
        """
        size = max(1, min(size, max_elements // max(self.sizes, default=1)))
        sample_table = bounded_sample(
            self.distinct.select("id", "vector"), size, "id", seed, len(self)
        ).toArrow()
        return {
            dim: unit(to_scaled_matrix(group["vector"], dim))
            for dim, group in group_by_length(sample_table)
        }

    def to_every_copy(self, results_df: DataFrame) -> DataFrame:
        """Propagate results from canonical IDs to their duplicates. Expects at most one row per distinct ``id``."""
        if self.others is None:
            return results_df
        counts_df = self.others.groupBy("first").agg(*named(copies="count(*)"))
        canonical_df = checkpoint(
            counts_df.join(
                results_df.withColumnRenamed("id", "first").hint("merge"), "first"
            )
        )
        return results_df.unionByName(
            join_salted(self.others, canonical_df, "first").drop("first", "copies")
        )


def is_valid_vector(vector: str) -> str:
    """Build a SQL predicate checking that a vector is non-null, non-zero and has only finite components."""
    max_abs = f"greatest(array_max({vector}), -array_min({vector}))"
    return f"coalesce({max_abs} > 0 AND {max_abs} < {INFINITY} AND forall({vector}, x -> x IS NOT NULL), false)"


def group_by_length(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Yield ``(dimension, rows)`` for each distinct dimension in the ``vector`` column."""
    dimensions = pc.list_value_length(table["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        yield dimension, table.filter(dimensions == dimension)


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so squaring cannot overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimension)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row as one binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise the output of :func:`pack_matrix`. Requires at least one value."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    return np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=-1))


def unit(matrix: np.ndarray) -> np.ndarray:
    """Normalise each row to unit L2 norm."""
    return matrix / lengths(matrix)[:, None]


def rowwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of corresponding rows.

    Unlike a matrix product, this gives identical results for identical rows regardless of their position.
    """
    return (left * right).sum(axis=-1) / (lengths(left) * lengths(right))

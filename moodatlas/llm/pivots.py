"""Executor-side helpers that encode vectors as pivot rankings and compare them by Spearman's footrule."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from moodatlas.llm.vectors import unit

# Pivot ids are stored as uint16.
MAX_PIVOTS = 1 << 16

_CELLS_PER_BATCH = 1 << 21
# A query ranks 1 / _HORIZON_SHARE of the pivots, but at least _MIN_HORIZON. The rest tie for the next rank.
_HORIZON_SHARE = 6
_MIN_HORIZON = 512


@dataclass(frozen=True)
class Pivots:
    """Unit pivot vectors (``directions``) of one dimension. A vector is encoded as its ``prefix`` nearest pivots."""

    directions: np.ndarray
    prefix: int

    @classmethod
    def among(cls, sample: np.ndarray, prefix_length: int) -> "Pivots":
        """Build pivots by deduplicating a uniform sample, so pivot density is proportional to data density.

        Nearby pivots get nearby ids, so their posting lists tend to be co-located in one task.
        """
        unique_indices = np.sort(
            np.unique(sample.round(5), axis=0, return_index=True)[1]
        )
        directions = sample[unique_indices].astype(np.float32)
        cluster_ids = (directions @ directions[: math.isqrt(len(directions))].T).argmax(
            axis=1
        )
        return cls(
            directions[cluster_ids.argsort(kind="stable")],
            min(prefix_length, len(directions)),
        )

    def __len__(self) -> int:
        return len(self.directions)

    @property
    def horizon(self) -> int:
        """The number of pivots ranked for each query."""
        return min(
            len(self), max(len(self) // _HORIZON_SHARE, _MIN_HORIZON, self.prefix)
        )

    def prefixes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's ``prefix`` nearest pivots, nearest first."""
        return np.vstack(
            [
                rankings.astype(np.uint16)
                for rankings in self._orders(vectors, self.prefix)
            ]
        )

    def orders(self, vectors: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Yield the ids of each vector's ``k`` nearest pivots, nearest first."""
        for rankings in self._orders(vectors, k):
            yield from rankings

    def places(self, ranking: np.ndarray) -> np.ndarray:
        """Return each pivot's rank in a query's ``ranking``. Unranked pivots get ``len(ranking)``."""
        ranks = np.full(len(self), len(ranking), np.int16)
        ranks[ranking] = np.arange(len(ranking))
        return ranks

    def _orders(self, vectors: np.ndarray, k: int) -> Iterator[np.ndarray]:
        batch_size = max(1, _CELLS_PER_BATCH // len(self))
        for start in range(0, len(vectors), batch_size):
            yield top_k_indices(
                unit(vectors[start : start + batch_size]).astype(np.float32)
                @ self.directions.T,
                k,
            )


def footrule_distance(ranks: np.ndarray) -> np.ndarray:
    """Return Spearman's footrule distance per row, given the query's ``ranks`` for the row's prefix pivots."""
    return np.einsum(
        "ij->i",
        np.abs(ranks - np.arange(ranks.shape[1], dtype=ranks.dtype)),
        dtype=np.int32,
    )


def top_k_indices(cosines: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest cosines, compared as float32, largest first.

    When ``k`` is small relative to the column count, the columns are first grouped and pruned: the top
    ``k`` values must lie in the ``k`` groups with the largest maxima.
    """
    num_rows, num_columns = cosines.shape
    group_size = math.isqrt(num_columns // k)
    columns = np.arange(num_columns)
    if group_size >= 4:
        num_groups = num_columns // group_size
        top_groups = top_k_indices(
            cosines[:, : group_size * num_groups]
            .reshape(num_rows, group_size, num_groups)
            .max(axis=1),
            k,
        )
        candidate_columns = (
            top_groups[:, None] + num_groups * np.arange(group_size)[:, None]
        ).reshape(num_rows, -1)
        columns = np.hstack(
            [
                candidate_columns,
                np.tile(columns[group_size * num_groups :], (num_rows, 1)),
            ]
        )
        cosines = np.take_along_axis(cosines, columns, 1)
    # Non-negative floats sort like their bit patterns. Packing the column into the low bits avoids a slow argsort.
    sort_keys = (
        np.abs(1 - cosines)
        .astype(np.float32, copy=False)
        .view(np.int32)
        .astype(np.int64)
        << 32
        | columns
    )
    sort_keys.partition(min(k, num_columns) - 1)
    return np.sort(sort_keys[:, :k]) & 0xFFFFFFFF

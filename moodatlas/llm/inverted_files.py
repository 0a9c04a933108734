"""Partition the inverted files of a permutation index across tasks and scan each partition for candidates."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from moodatlas.llm.pivots import Pivots, footrule_distance
from moodatlas.llm.vectors import rowwise_cosines, concat_ranges

# Lower bounds that add no cost on large tables and make search on small tables nearly exact.
_MIN_POSTINGS = 4096
_MIN_RERANKED = 256
# A quantile is reliable only if the recall target allows at least this many sampled neighbours to be missed.
_MIN_MISSES = 10
# A query this similar to all its prefix pivots is in a dense cluster, which may lie entirely within the radius.
# In that case, prune postings beyond _SLACK times the k-th smallest footrule distance.
_DENSE_CLUSTER_COSINE = 0.9
_SLACK = 2.5
# The modulus of the minimal standard Lehmer generator (MINSTD), and the multiplier that advances it two steps.
_MODULUS = 2**31 - 1
_MULTIPLIER = 48271**2 % _MODULUS

HASHED_ID = f"(pmod(id, {_MODULUS}) * {_MULTIPLIER} % {_MODULUS})"


def hash_ids(ids: np.ndarray) -> np.ndarray:
    """Hash each id, matching the ``HASHED_ID`` SQL expression."""
    return ids % _MODULUS * _MULTIPLIER % _MODULUS


@dataclass(frozen=True)
class InvertedFiles:
    """Inverted files for one vector length. A query scans ``probes`` files and keeps the rows within ``radius``.

    A row has a posting under each of its first ``postings`` pivots. All postings share one offset range,
    with pivot p occupying ``starts[p]`` to ``starts[p + 1]``. The range is split into equal-sized
    partitions (packs), so small files share a pack and a large file spans several.
    """

    pivots: Pivots
    postings: int
    starts: np.ndarray
    pack_size: int
    probes: int
    radius: float = math.inf

    def __len__(self) -> int:
        return int(self.starts[-1] - self.starts[0])

    def calibrated(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
    ) -> "InvertedFiles":
        """Return an index with the fewest probes and smallest radius reaching ``recall`` of the true ``neighbours``."""
        prefixes = self.pivots.prefixes(neighbours)
        orders = self.pivots.orders(queries, self.pivots.horizon)
        ranks = np.vstack(
            [
                self.pivots.places(order)[prefixes[query_idx == i]]
                for i, order in enumerate(orders)
            ]
        )
        if len(ranks) * (1 - recall) < _MIN_MISSES:
            return self
        # Scanning postings costs more than reranking them, so it gets most of the error budget.
        required_probes = (
            np.quantile(ranks[:, : self.postings].min(axis=1), 1 - (1 - recall) * 3 / 4)
            + 1
        )
        probes = math.ceil(
            max(required_probes, _MIN_POSTINGS * len(self.pivots) / len(self))
        )
        radius = np.quantile(footrule_distance(ranks), 1 - (1 - recall) / 4)
        return replace(self, probes=min(probes, self.pivots.horizon), radius=radius)

    def packs_of_rows(self, ids: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Return the pack id for each posting of each row."""
        files = prefixes[:, : self.postings].astype(np.int64)
        hashes = hash_ids(ids)[:, None]
        return (
            self.starts[files] + hashes % (self.starts[files + 1] - self.starts[files])
        ) // self.pack_size

    def packs_of_files(self, files: np.ndarray) -> np.ndarray:
        """Return the ids of the packs containing postings from the given files."""
        files = files[self.starts[files] < self.starts[files + 1]]
        first_packs = self.starts[files] // self.pack_size
        last_packs = (self.starts[files + 1] - 1) // self.pack_size
        return np.unique(concat_ranges(first_packs, last_packs - first_packs + 1))

    def candidates(
        self,
        pack_id: int,
        ids: np.ndarray,
        prefixes: np.ndarray,
        queries: np.ndarray,
        k: int,
    ) -> Iterator[np.ndarray]:
        """For each query, yield the pack's candidate ids for top-``k`` reranking, selected by footrule distance."""
        rows, prefix_positions = np.nonzero(
            self.packs_of_rows(ids, prefixes) == pack_id
        )
        sort_idx = prefixes[rows, prefix_positions].argsort(kind="stable")
        rows = rows[sort_idx]
        prefix_positions = prefix_positions[sort_idx]
        starts = prefixes[rows, prefix_positions].searchsorted(
            np.arange(len(self.pivots) + 1)
        )
        ids = ids[rows]
        prefixes = prefixes[rows]
        min_candidates = max(k, _MIN_RERANKED * len(rows) // len(self))
        for query, order in zip(
            queries, self.pivots.orders(queries, self.pivots.horizon)
        ):
            files = order[: self.probes]
            scanned = concat_ranges(starts[files], starts[files + 1] - starts[files])
            ranks = self.pivots.places(order).take(
                prefixes.take(scanned, axis=0), mode="wrap"
            )
            distances = footrule_distance(ranks)
            # A row may be scanned once in each of its files, so scale the counts by the postings per row.
            kth_distance, min_radius = (
                _kth_smallest(distances, count * self.postings)
                for count in (k, min_candidates)
            )
            in_dense_cluster = (
                rowwise_cosines(
                    self.pivots.directions[order[self.pivots.prefix - 1]], query
                )
                > _DENSE_CLUSTER_COSINE
            )
            radius = (
                min(self.radius, _SLACK * kth_distance)
                if in_dense_cluster
                else self.radius
            )
            matches = np.flatnonzero(distances <= max(radius, min_radius))
            # Deduplicate by emitting each row only from the first of its files in the query's pivot order.
            yield ids[
                scanned[
                    matches[
                        ranks[matches, : self.postings].argmin(axis=1)
                        == prefix_positions[scanned[matches]]
                    ]
                ]
            ]


def _kth_smallest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th smallest value, or infinity if there are at most ``k`` values."""
    return np.partition(values, k - 1)[k - 1] if k < len(values) else math.inf

"""Binary codes from iterative quantisation, indexed in multi-index Hamming tables.

Iterative quantisation (Gong and Lazebnik, 2011) rotates the centred principal components to minimise
the sign quantisation error, which gives balanced bits. Multi-index hashing (Norouzi et al., 2012) splits
a code into substrings, with one table each: similar codes nearly match on at least one substring.
A substring's high bits select the partition, within which the neighbours of its low bits are probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np

from moodatlas.llm.vectors import concat_ranges, unit

_MAX_COMPONENTS = 128
_ITERATIONS = 20
_MIN_PROBES = 2048
# Maximum Hamming distance between the low bits of neighbouring substrings.
_PROBE_RADIUS = 2
# Extra low bits, giving 2 ** _SPARE_BITS times as many buckets as there are vectors sharing the same high bits.
_SPARE_BITS = 3
# Each entry stores whole substrings totalling about this many bits, enough to reject nearly all false positives.
_CARRIED_BITS = 200
_PAIRS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class HammingTables:
    """``count`` substrings of ``width`` bits, with ``probed`` low bits. Codes within ``radius`` qualify for reranking."""

    centre: np.ndarray
    projection: np.ndarray
    count: int
    width: int
    probed: int
    radius: int = 0

    @classmethod
    def untrained(
        cls, dim: int, n_rows: int, cell_rows: int, threshold: float, recall: float
    ) -> "HammingTables":
        """Build random-projection tables that reach ``recall`` at ``threshold``, and more for closer pairs.

        Uses enough high bits to split ``n_rows`` vectors into partitions of ``cell_rows``,
        and enough tables to reach the target recall.
        """
        flip_prob = math.acos(threshold) / math.pi
        low_bits = (min(n_rows, cell_rows) - 1).bit_length() + _SPARE_BITS
        width = low_bits + ((n_rows - 1) // cell_rows).bit_length()

        def collision_probability() -> float:
            terms = (
                math.comb(min(low_bits, width), n)
                * flip_prob**n
                * (1 - flip_prob) ** (width - n)
                for n in range(_PROBE_RADIUS + 1)
            )
            return sum(terms)

        while collision_probability() < 0.01:
            width -= 1
        n_tables = math.ceil(
            math.log((1 - recall) / 2) / math.log(1 - min(collision_probability(), 0.5))
        )
        projection = np.random.default_rng(dim).standard_normal((dim, n_tables * width))
        return cls(
            np.zeros(dim), projection, n_tables, width, min(low_bits, width)
        )._with_radius(flip_prob)

    def fitted(
        self, sample: np.ndarray, threshold: float, recall: float, seed: int
    ) -> "HammingTables":
        """Return a copy of these tables with rotations learnt from a ``sample`` of unit vectors.

        Recall is measured on synthetic pairs at exactly the threshold, and the substring width is
        reduced until the target is met.
        """
        rng = np.random.default_rng(seed)
        # Cap the centre's norm: a centre located among near-duplicates would give them opposite codes.
        mean = sample.mean(axis=0)
        max_distance = max(0.0, 1 - 1.5 * math.sqrt(2 - 2 * threshold))
        centre = mean * max_distance / max(np.linalg.norm(mean), max_distance, 1e-9)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -_MAX_COMPONENTS:
        ]
        n_rotations = math.ceil(self.count * self.width / components.shape[1])
        # Fit each rotation on its own random half of the sample, so that they do not all converge to the same one.
        subsamples = (
            rng.permutation(centred)[: len(centred) // 2] @ components
            for _ in range(n_rotations)
        )
        projection = np.hstack(
            [components @ learn_rotation(subsample, rng) for subsample in subsamples]
        )

        tables = replace(self, centre=centre, projection=projection)
        probes = np.resize(sample, (max(len(sample), _MIN_PROBES), sample.shape[1]))
        perturbed = _perturb_to_cosine(probes, threshold, rng)
        while True:
            diff_bits = tables.substrings(probes) ^ tables.substrings(perturbed)
            if tables.meet(diff_bits).any(axis=1).mean() >= recall:
                max_distance = (
                    np.bitwise_count(diff_bits[:, : tables.carried]).sum(axis=1).max()
                )
                return tables._with_radius(math.acos(threshold) / math.pi, max_distance)
            tables = replace(
                tables,
                width=tables.width - 1,
                probed=min(tables.probed, tables.width - 1),
            )

    @property
    def carried(self) -> int:
        """The number of substrings stored with each entry."""
        return min(self.count, math.ceil(_CARRIED_BITS / self.width))

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as one integer substring per table."""
        bits = (vectors - self.centre) @ self.projection[
            :, : self.count * self.width
        ] > 0
        return self._widened(
            np.packbits(
                bits.reshape(-1, self.count, self.width), axis=2, bitorder="little"
            )
        )

    def packed(self, substrings: np.ndarray) -> np.ndarray:
        """Pack the first ``carried`` substrings of each code into bytes, dropping the padding bytes."""
        code_bytes = substrings[:, : self.carried, None].astype("<i8").view(np.uint8)
        return code_bytes[:, :, : math.ceil(self.width / 8)].reshape(
            len(substrings), -1
        )

    def unpacked(self, packed: np.ndarray) -> np.ndarray:
        """Unpack the output of :meth:`packed` into integer substrings."""
        return self._widened(packed.reshape(len(packed), self.carried, -1))

    def meet(self, diff_bits: np.ndarray) -> np.ndarray:
        """Return whether substrings with the given XOR share their high bits and are within the probe radius."""
        return (diff_bits >> self.probed == 0) & (
            np.bitwise_count(diff_bits) <= _PROBE_RADIUS
        )

    def close_pairs(
        self, table_idx: int, keys: np.ndarray, group_ids: np.ndarray, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs with neighbouring ``keys`` and close ``codes`` not found by an earlier table.

        Rows in the same group are never paired, so even large groups add no comparisons among themselves.
        """
        probe_masks = [
            sum(bits)
            for n in range(_PROBE_RADIUS + 1)
            for bits in combinations(1 << np.arange(self.probed), n)
        ]
        order = np.argsort(keys << 32 | group_ids)
        entries = (keys << 32 | group_ids)[order]
        bucket_sizes = np.bincount(keys, minlength=1 << self.probed)
        bucket_ends = np.cumsum(bucket_sizes)
        is_occupied = bucket_sizes > 0
        for rows in np.array_split(
            order, 1 + len(keys) * len(probe_masks) // _PAIRS_PER_BATCH
        ):
            probes = (keys[rows] ^ np.array(probe_masks)[:, None]).ravel()
            hits = np.flatnonzero(is_occupied[probes])
            query_rows = rows[hits % len(rows)]
            probes = probes[hits]
            starts = entries.searchsorted(probes << 32 | group_ids[query_rows], "right")
            counts = bucket_ends[probes] - starts
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH)) + 1
            )
            for batch in np.split(np.arange(len(hits)), split_points):
                a = np.repeat(query_rows[batch], counts[batch])
                b = order[concat_ranges(starts[batch], counts[batch])]
                diff_bits = codes.take(a, axis=0) ^ codes.take(b, axis=0)
                distances = np.einsum(
                    "ij->i",
                    np.bitwise_count(diff_bits[:, : self.carried]),
                    dtype=np.int32,
                )
                candidates = np.flatnonzero(distances <= self.radius)
                candidates = candidates[
                    ~self.meet(diff_bits[candidates, :table_idx]).any(axis=1)
                ]
                yield a[candidates], b[candidates]

    def _with_radius(self, flip_prob: float, min_radius: int = 0) -> "HammingTables":
        mean_distance = flip_prob * self.carried * self.width
        return replace(
            self,
            radius=math.ceil(
                max(min_radius, mean_distance + 5 * math.sqrt(mean_distance))
            ),
        )

    @staticmethod
    def _widened(code_bytes: np.ndarray) -> np.ndarray:
        return np.pad(code_bytes, [(0, 0), (0, 0), (0, 8 - code_bytes.shape[2])]).view(
            "<i8"
        )[:, :, 0]


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation from a random start by alternating sign quantisation and orthogonal Procrustes updates.

    With fewer points than dimensions the problem is underdetermined, so the random rotation is returned.
    """
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(iterations if len(points) >= points.shape[1] else 0):
        u, _, vh = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vh
    return rotation


def _perturb_to_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector roughly towards another so that its cosine similarity to the original is ``cosine``."""
    if sample.shape[1] == 1:
        return sample
    targets = rng.permutation(sample) + 0.1 * unit(rng.standard_normal(sample.shape))
    orthogonal = unit(targets - (targets * sample).sum(axis=1, keepdims=True) * sample)
    return cosine * sample + math.sqrt(1 - cosine**2) * orthogonal

"""Find near-duplicate embeddings using multi-index Hamming tables and exact cosine verification.

The hash tables store only packed codes. A vector is fetched only for the cells in which its code has
a candidate match, and each pair is handled by the first table in which it collides.

Three optimizations avoid quadratic cost on large clusters of duplicates. Identical vectors are
deduplicated first. Vectors within half the threshold angle of a common centroid form a *core*: by the
triangle inequality they are all linked, so they are counted without pairwise comparison. The rest of an
oversized cell is compared in bounded tiles, which return counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import named
from moodatlas.llm.binary_codes import HammingTables
from moodatlas.llm.components import spanning_edges
from moodatlas.llm.frames import BloomFilter
from moodatlas.llm.vectors import (
    VectorCounts,
    Vectors,
    group_by_length,
    rowwise_cosines,
    to_scaled_matrix,
    pack_matrix,
    unit,
    unpack_matrix,
)
from moodatlas.operators.components import connected_components
from moodatlas.operators.joins import LookupTable, join_salted
from moodatlas.session import get_compute_partitions, broadcast_by_value

# Minimum number of close neighbours in the sample, including the vector itself, needed to form a core.
_MIN_CORE_SIZE = 4
# Minimum number of sampled vectors of a given length needed to learn a rotation.
_MIN_SAMPLE_SIZE = 32
# A cell is split into blocks once it exceeds this multiple of its target row count.
_CELLS_PER_BLOCK = 4
_CELLS_PER_TASK = 32
_COMPONENTS_PER_BATCH = 1 << 20
# The 64-bit golden ratio constant, a standard odd multiplier for hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TILE_KEYS = ["length", "tab", "cell", "low", "high"]


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    *,
    recall: float = 0.99,
    sample_size: int = 4096,
    cell_rows: int = 8192,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates and return one row per key with ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal, non-null labels are linked if they collide in the hash tables and their cosine
    similarity is at least ``threshold``. The codes are trained on at most ``sample_size`` vectors to
    achieve ``recall`` for pairs exactly at the threshold. ``n_links`` counts direct links,
    ``component_id`` is the smallest key in the connected component, and ``kept`` marks the row with that key.

    Each vector length has its own codes and tables; vectors of different lengths are never compared.
    A vector that is null, zero or contains a null or non-finite component has no links. A key identifies
    one vector, so duplicate rows count once, while identical vectors with different keys are linked. Rows
    with a null key are dropped, other columns are ignored, and empty input gives an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    vectors = Vectors.of(embeddings, key, vector, label)
    encoder = _VectorEncoder(
        vectors.sizes,
        vectors.sample(sample_size, seed),
        cell_rows,
        threshold,
        recall,
        seed,
    )
    encoder_bc = broadcast_by_value(embeddings.sparkSession, encoder)
    encoded_df = _encode_vectors(vectors.distinct, encoder_bc)
    edges_df = _verify_candidates(
        checkpoint(_candidates(encoded_df, encoder_bc)), vectors.distinct, encoder_bc
    )
    if encoder.has_cores:
        edges_df = edges_df.union(_core_edges(encoded_df))
    if vectors.others is not None:
        edges_df = edges_df.union(
            vectors.others.groupBy(*named(node="first", other="first")).count()
        )
    edges_df = checkpoint(edges_df)

    roots_df = connected_components(edges_df).toDF("id", "root").hint("merge")
    clusters_df = checkpoint(
        edges_df.groupBy(*named(id="node"))
        .agg(*named(links="sum(links)"))
        .join(roots_df, "id", "left")
        .select("id", "links", *named(root="coalesce(root, id)"))
    )
    return vectors.keys.join(
        vectors.to_every_copy(clusters_df).hint("merge"), "id", "left"
    ).select(
        *named(
            **{key: "id"},
            n_links="coalesce(links, 0)",
            component_id="coalesce(root, id)",
        ),
        *named(kept="coalesce(root = id, true)"),
    )


class _CoreCentroids:
    """Unit centroids of the dense clusters in a sample, which cover the large clusters in the full table."""

    def __init__(self, sample: np.ndarray, threshold: float):
        self.cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        unassigned = np.ones(len(sample), bool)
        centroids = []
        for start in range(0, len(sample), 256):
            is_close = sample[start : start + 256] @ sample.T >= self.cosine
            for neighbours in is_close[is_close.sum(axis=1) >= _MIN_CORE_SIZE]:
                if (neighbours & unassigned).sum() >= _MIN_CORE_SIZE:
                    centroids.append(
                        unit(
                            sample[neighbours & unassigned].sum(axis=0, keepdims=True)
                        )[0]
                    )
                    unassigned &= ~neighbours & (sample @ centroids[-1] < self.cosine)
        self.centres = np.reshape(centroids, (-1, sample.shape[1]))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each unit vector, or -1 if there is none."""
        in_core = np.column_stack(
            [np.zeros(len(vectors), bool), vectors @ self.centres.T >= self.cosine]
        )
        return in_core.argmax(axis=1) - 1


class _VectorEncoder:
    """Hash tables and core centroids for each vector length. Memory use is bounded by the sample size."""

    def __init__(
        self,
        sizes: dict[int, VectorCounts],
        sample: dict[int, np.ndarray],
        cell_rows: int,
        threshold: float,
        recall: float,
        seed: int,
    ):
        self.sizes = sizes
        self.cell_rows = cell_rows
        self.threshold = threshold
        self._recall = recall
        self._cores = {
            length: _CoreCentroids(rows, threshold) for length, rows in sample.items()
        }
        self._learnt = {}
        self.has_cores = any(len(cores.centres) for cores in self._cores.values())
        for length, cores in self._cores.items():
            # Replace each core with its centroid so that dense clusters do not dominate bit balancing.
            training_vectors = np.vstack(
                [sample[length][cores.of(sample[length]) < 0], cores.centres]
            )
            if len(training_vectors) >= _MIN_SAMPLE_SIZE:
                self._learnt[length] = self.tables(length).fitted(
                    training_vectors, threshold, recall, seed
                )

    def tables(self, length: int) -> HammingTables:
        """Return the trained tables or, for an undersampled length, random ones that are identical in every task."""
        params = (
            self.sizes[length].largest_label,
            self.cell_rows,
            self.threshold,
            self._recall,
        )
        return self._learnt.get(length) or HammingTables.untrained(length, *params)

    def cells(self, length: int) -> int:
        """Return the number of cells per table. Rare labels share cells, while a frequent label spans many."""
        return math.ceil(self.sizes[length].rows / self.cell_rows)

    def coded(self, batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        """Replace each row's vector with its ``core``, packed ``code``, and a cell and key for each table."""
        tables = self.tables(length)
        vectors = unit(to_scaled_matrix(batch["vector"], length))
        substrings = tables.substrings(vectors)
        labels = batch["label"].cast(pa.binary()).dictionary_encode()
        label_hashes = np.array(
            [crc32(label) for label in labels.dictionary.to_pylist()], np.uint64
        )
        hashes = (
            label_hashes[labels.indices, None] * _HASH_MULTIPLIER
            + (substrings >> tables.probed).astype(np.uint64)
        ) * _HASH_MULTIPLIER
        # XORing a label's keys with one mask preserves their distances and separates labels that share a cell.
        keys = (substrings ^ (hashes >> 8).astype(np.int64)) & (1 << tables.probed) - 1
        offsets = np.arange(len(batch) + 1) * tables.count
        core_ids = (
            self._cores[length].of(vectors)
            if length in self._cores
            else np.full(len(batch), -1)
        )
        return pa.record_batch(
            {
                **{name: batch[name] for name in ("id", "label", "copies")},
                "length": np.full(len(batch), length, np.int32),
                "core": core_ids.astype(np.int32),
                "code": pack_matrix(tables.packed(substrings)),
                "cell": pa.ListArray.from_arrays(
                    offsets, ((hashes >> 32) % self.cells(length)).astype("i4").ravel()
                ),
                "key": pa.ListArray.from_arrays(offsets, keys.astype(np.int32).ravel()),
            }
        )


def _encode_vectors(distinct_df: DataFrame, encoder_bc: Broadcast) -> DataFrame:
    """Encode vectors with :meth:`_VectorEncoder.coded`. The result is cheaper to recompute than to persist."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows in (
            group for batch in batches for group in group_by_length(batch)
        ):
            yield from (
                encoder_bc.value.coded(chunk, length)
                for chunk in _iter_chunks(rows, length)
            )

    code_schema = "length int, core int, code binary, cell array<int>, key array<int>"
    return distinct_df.mapInArrow(
        encode_batches, f"id bigint, label string, copies bigint, {code_schema}"
    )


def _core_edges(encoded_df: DataFrame) -> DataFrame:
    """Return an edge from each core member to the core's smallest id, counting links to all other members."""
    members_df = encoded_df.where("core >= 0").select(
        "id", *named(own="copies", crowd="struct(length, label, core)")
    )
    members_df = checkpoint(members_df)
    cores_df = members_df.groupBy("crowd").agg(
        *named(copies="count(*)", rows="sum(own)", first="min(id)")
    )
    return join_salted(members_df, cores_df, "crowd").select(
        *named(node="id", other="first", links="rows - own")
    )


def _candidates(encoded_df: DataFrame, encoder_bc: Broadcast) -> DataFrame:
    """Return the tile keys, ``side``, ``id``, ``core`` and ``key`` of each entry with a close code match."""
    entries_df = encoded_df.selectExpr(
        "id",
        "length",
        "core",
        "code",
        "posexplode(arrays_zip(cell, key)) AS (tab, entry)",
    )
    entries_df = entries_df.select("*", "entry.*").select(
        "*", *named(place="struct(length, tab, cell)")
    )
    # The largest core in an oversized cell gets dedicated blocks, which are not compared with each other.
    block_rows = _CELLS_PER_BLOCK * encoder_bc.value.cell_rows
    oversized_cells = LookupTable(
        entries_df.groupBy("place", "core")
        .count()
        .groupBy("place")
        .agg(
            *named(
                rows="sum(count)",
                main="max(struct(if(core < 0, 0, count) AS rows, nullif(core, -1) AS core))",
            )
        )
        .where(f"rows > {block_rows}")
        .select(
            "place",
            *named(
                main_core="main.core",
                loose_blocks=f"int(1 + (rows - main.rows) div {block_rows})",
                core_blocks=f"int(ceil(main.rows / {block_rows}))",
            ),
        )
    )
    block_expr = """int(if(core = main_core,
        loose_blocks + pmod(xxhash64(id), core_blocks), pmod(xxhash64(id), loose_blocks)))"""
    other_block_expr = "explode(sequence(0, loose_blocks - 1 + if(block < loose_blocks, core_blocks, 0)))"
    tiles_df = (
        oversized_cells.join(entries_df, "place", "left")
        .fillna({"loose_blocks": 1, "core_blocks": 0})
        .select("*", *named(block=block_expr))
        .select("*", *named(facing=other_block_expr))
        .select(
            "*",
            *named(
                low="least(block, facing)",
                high="greatest(block, facing)",
                side="block > facing",
            ),
        )
        .select(*_TILE_KEYS, "side", "id", "core", "key", "code")
    )

    def filter_tile(tile: pa.Table) -> pa.Table:
        tables = encoder_bc.value.tables(tile["length"][0].as_py())
        has_match = np.zeros(len(tile), bool)
        for a, b in _pairs(
            tile, tables, tables.unpacked(unpack_matrix(tile["code"], np.uint8))
        ):
            has_match[a] = has_match[b] = True
        return tile.drop_columns("code").filter(has_match)

    num_cells = sum(
        encoder_bc.value.cells(length) * encoder_bc.value.tables(length).count
        for length in encoder_bc.value.sizes
    )
    num_partitions = max(
        num_cells // _CELLS_PER_TASK, get_compute_partitions(encoded_df.sparkSession)
    )
    return (
        tiles_df.repartition(num_partitions, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(filter_tile, tiles_df.drop("code").schema)
    )


def _verify_candidates(
    candidates_df: DataFrame, distinct_df: DataFrame, encoder_bc: Broadcast
) -> DataFrame:
    """Return cosine-verified edges from ``node`` to ``other``, with partial counts of ``links`` outside its core."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        length = tile["length"][0].as_py()
        table_idx = tile["tab"][0].as_py()
        tables = encoder_bc.value.tables(length)
        vectors = tile["vector"].combine_chunks()
        codes = np.vstack(
            [
                tables.substrings(unit(to_scaled_matrix(chunk, length)))
                for chunk in _iter_chunks(vectors, length)
            ]
        )
        labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for a, b in _pairs(tile, tables, codes):
            pairs = np.column_stack([a, b])[
                (labels[a] == labels[b])
                & tables.meet(codes[a, table_idx] ^ codes[b, table_idx])
            ]
            for chunk in _iter_chunks(pairs, length):
                similarities = rowwise_cosines(
                    *(
                        to_scaled_matrix(vectors.take(indices), length)
                        for indices in chunk.T
                    )
                )
                a, b = chunk[similarities >= encoder_bc.value.threshold].T
                np.add.at(link_counts, np.append(a, b), copies[np.append(b, a)])
                old_roots, new_roots = spanning_edges(roots[a], roots[b])
                roots[old_roots] = new_roots
                roots = roots[roots]
        return pa.table(
            {"node": ids, "other": ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    prefiltered_df = BloomFilter(candidates_df, "id").doubtful(distinct_df)
    tiles_df = candidates_df.join(prefiltered_df.hint("merge"), "id").repartition(
        get_compute_partitions(distinct_df.sparkSession), *_TILE_KEYS
    )
    return tiles_df.groupBy(*_TILE_KEYS).applyInArrow(
        verify_tile, "node bigint, other bigint, links bigint"
    )


def _pairs(
    tile: pa.Table, tables: HammingTables, codes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs that do not share a core. A two-block tile yields only cross-block pairs."""
    core_ids = tile["core"].to_numpy()
    if tile["low"][0] == tile["high"][0]:
        group_ids = np.where(core_ids < 0, np.arange(len(tile)), len(tile) + core_ids)
    else:
        group_ids = tile["side"].to_numpy().astype(np.int64)
    for a, b in tables.close_pairs(
        tile["tab"][0].as_py(),
        tile["key"].to_numpy().astype(np.int64),
        group_ids,
        codes,
    ):
        no_shared_core = (core_ids[a] != core_ids[b]) | (core_ids[a] < 0)
        yield a[no_shared_core], b[no_shared_core]


def _iter_chunks(rows: pa.RecordBatch | pa.Array | np.ndarray, length: int) -> Iterator:
    """Split rows into bounded chunks, sized for vectors of the given ``length``."""
    chunk_size = max(1, min(_COMPONENTS_PER_BATCH // length, 4096))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )

"""Near-duplicate detection using SimHash (Charikar, 2002) and deletion variants (Zhang et al., 2013).

If two fingerprints within Hamming distance k are split into ``k // 2 + 1`` segments, some segment
differs by at most one bit, and matches once that bit is masked. An equi-join on all single-bit-masked
variants therefore finds every such pair, with join keys twice as long as exact segment matching allows.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.sql import named, quoted
from moodatlas.llm.components import spanning_edges
from moodatlas.llm.frames import BloomFilter, pack_row
from moodatlas.operators.components import connected_components
from moodatlas.operators.joins import join_salted

_HASH_SEED = 42
# Approximate number of fingerprints per block when verifying those that share a segment.
_BLOCK_SIZE = 512
_PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: str, shingle: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. Each window of ``shingle`` words is joined
    with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is set if it is set
    in more than half of the hashes, so ties give 0. Null text or text without words has fingerprint 0.
    """
    if shingle < 1:
        raise ValueError(f"A shingle needs at least one word, got {shingle}.")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle) for text in texts], pa.int64()
        )

    return simhash(col(text).cast("binary"))


def cluster_near_duplicates(
    df: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return ``key``, ``fingerprint`` and ``component_id`` for each document.

    ``component_id`` is the smallest key in the connected component of fingerprints linked within Hamming
    distance ``max_distance``. Rows are linked by text only, never by a shared key. Null keys are skipped,
    so ``component_id`` is null only if every key in the cluster is null. Null and empty texts have
    fingerprint 0 and are clustered normally. Duplicate rows are preserved, other columns are ignored,
    and an empty input gives an empty result.
    """
    hashes_df = checkpoint(
        df.select(
            *named(id=quoted(key)), fingerprint(quoted(text), shingle).alias("print")
        )
    )
    clusters_df = _cluster_fingerprints(hashes_df, max_distance)
    return join_salted(hashes_df, clusters_df, "print", "left").select(
        *named(**{key: "id"}, fingerprint="print", component_id="coalesce(leader, id)")
    )


def drop_near_duplicates(
    df: DataFrame,
    *,
    shingle: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`cluster_near_duplicates`.

    A row with the smallest key (nulls last) is kept, even if keys or entire rows are duplicated. A Bloom
    filter flags rows that may need to be dropped or deduplicated, and only those candidates are shuffled.
    """
    id_expr = f"struct({quoted(key)} IS NULL AS unnamed, {quoted(key)} AS id, xxhash64({quoted(text)}) AS text)"
    hashes_df = checkpoint(
        df.select(*named(id=id_expr), fingerprint(quoted(text), shingle).alias("print"))
    )
    duplicates_df = checkpoint(
        join_salted(hashes_df, _cluster_fingerprints(hashes_df, max_distance), "print")
        .groupBy("id", *named(leads="id = leader"))
        .count()
        .where("NOT leads OR count > 1")
    )
    packed_df = df.select(pack_row(df), *named(id=id_expr))
    bloom_filter = BloomFilter(duplicates_df, "id")
    candidates_df = (
        bloom_filter.doubtful(packed_df)
        .dropDuplicates(["id"])
        .join(duplicates_df.hint("merge"), "id", "left")
    )
    return (
        bloom_filter.clear(packed_df)
        .select("row.*")
        .union(candidates_df.where("leads IS NOT FALSE").select("row.*"))
    )


def fingerprint_edges(
    hashes_df: DataFrame, max_distance: int = 3, block: int = _BLOCK_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges that connect the distinct ``print`` values as all near-duplicate pairs would.

    Variants are generated from distinct segment values, so at most two values share a variant and the
    join key is not skewed. The fingerprints for each segment value are split into blocks. Each block pair
    is verified within one task and emits a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits, got {max_distance}.")
    num_segments = max(2, max_distance // 2 + 1)
    bounds = [64 * index // num_segments for index in range(num_segments + 1)]
    # A segment stores its value in the low 32 bits and its index above; a variant adds the masked bit's position.
    segment_exprs = ", ".join(
        f"(shiftrightunsigned(print, {low}) & {(1 << high - low) - 1}L) | {index << 32}L"
        for index, (low, high) in enumerate(pairwise(bounds))
    )
    segments_df = hashes_df.select(
        "print", *named(segment=f"explode(array({segment_exprs}))")
    )
    counts_df = checkpoint(
        segments_df.groupBy("segment").agg(*named(copies="count(*)"))
    )
    blocks = f"int(ceil(copies / {block}))"

    variants_df = counts_df.select(
        "*", *named(bit=f"explode(sequence(0, {-(-64 // num_segments) - 1}))")
    ).select(
        "*",
        *named(variant="(segment & ~shiftleft(1L, bit)) | shiftleft(bigint(bit), 40)"),
    )
    bit_unset_df = variants_df.where("bit_get(segment, bit) = 0").select(
        "variant", *named(blocks_a=blocks)
    )
    bit_set_df = variants_df.where("bit_get(segment, bit) = 1").select(
        "variant", *named(blocks_b=blocks)
    )
    base_segment = f"(variant & {(1 << 40) - 1})"
    neighbours_df = bit_unset_df.join(bit_set_df.hint("merge"), "variant").select(
        *named(
            a=base_segment,
            b=f"{base_segment} | shiftleft(1L, int(shiftright(variant, 40)))",
        ),
        "blocks_a",
        "blocks_b",
    )
    exact_df = counts_df.where("copies > 1").select(
        *named(a="segment", b="segment", blocks_a=blocks, blocks_b=blocks)
    )
    block_pairs_df = (
        neighbours_df.union(exact_df)
        .select("*", *named(block_a="explode(sequence(0, blocks_a - 1))"))
        .select(
            "a",
            "b",
            "block_a",
            *named(block_b="explode(sequence(if(a = b, block_a, 0), blocks_b - 1))"),
        )
    )
    block_members_df = checkpoint(
        join_salted(segments_df, counts_df, "segment")
        .groupBy("segment", *named(block=f"int(pmod(xxhash64(print), {blocks}))"))
        .agg(*named(prints="collect_list(print)"))
    ).hint("merge")
    return (
        block_pairs_df.join(
            block_members_df.toDF("a", "block_a", "left"), ["a", "block_a"]
        )
        .join(block_members_df.toDF("b", "block_b", "right"), ["b", "block_b"])
        .select("left", "right")
        .mapInArrow(
            partial(_verify_candidates, max_distance=max_distance),
            "node bigint, other bigint",
        )
    )


def _cluster_fingerprints(hashes_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``print``, ``copies`` and ``leader`` (the cluster's smallest ID) for clusters with multiple rows."""
    distinct_df = checkpoint(
        hashes_df.groupBy("print").agg(*named(copies="count(*)", id="min(id)"))
    )
    roots_df = connected_components(fingerprint_edges(distinct_df, max_distance)).toDF(
        "print", "root"
    )
    nodes_df = distinct_df.join(roots_df.hint("merge"), "print", "left").withColumn(
        "root", coalesce("root", "print")
    )
    clusters_df = checkpoint(
        nodes_df.groupBy("root")
        .agg(*named(leader="min(id)", copies="count(*)", rows="sum(copies)"))
        .where("rows > 1")
    )
    members_df = nodes_df.select("print", "root", *named(own="copies"))
    return checkpoint(
        join_salted(members_df, clusters_df, "root").select(
            "print", "leader", *named(copies="own")
        )
    )


def _simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row's ``left`` and ``right`` fingerprints in chunks, yielding spanning edges for the matches."""
    for batch in batches:
        left_sizes, right_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        chunk_bounds = (
            np.flatnonzero(
                np.diff(np.cumsum(left_sizes * right_sizes) // _PAIRS_PER_BATCH)
            )
            + 1
        )
        for start, end in pairwise([0, *chunk_bounds, len(batch)]):
            left, right = (
                column[start:end].flatten().to_numpy() for column in batch.columns
            )
            pair_counts = np.repeat(right_sizes[start:end], left_sizes[start:end])
            offsets = np.repeat(
                np.cumsum(right_sizes[start:end]), left_sizes[start:end]
            ) - np.cumsum(pair_counts)
            a = np.repeat(left, pair_counts)
            b = right[np.repeat(offsets, pair_counts) + np.arange(pair_counts.sum())]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(spanning_edges(a[is_match], b[is_match])), names=["node", "other"]
            )

"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from moodatlas.llm import queries
from moodatlas.llm.simhash import (
    drop_near_duplicates,
    fingerprint_edges,
    cluster_near_duplicates,
)
from tests.brute_force import smallest_reachable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(hashes: dict, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force(spark, tmp_path):
    texts = [
        f"{prose(seed, 300)} {prose(variant, variant % 9)}"
        for seed in range(8)
        for variant in range(25)
    ]
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, texts[0].upper(), "a b c d", prose(99, 30_000)]
        )
    )
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    component_ids = smallest_reachable(hashes, close_pairs(hashes, 3))
    assert 20 < len(set(component_ids.values())) < len(set(hashes.values())) - 20
    actual = collect_rows(
        queries.simhash_duplicates(spark, write_data_dir(tmp_path, documents=rows))
    )
    assert sorted(actual) == [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id]) for doc_id in hashes
    ]


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_splitting_hot_bucket_into_blocks_preserves_components(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))] + [
        2**63 + 12345
    ] * 40
    unsigned = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), n % 5))
        for c in centres
        for n in range(12)
    }
    hashes = {value - (value >> 63 << 64): value for value in unsigned}
    hashes_df = spark.createDataFrame([(value,) for value in hashes], "print bigint")
    edges = collect_rows(fingerprint_edges(hashes_df, distance, block=16))
    assert smallest_reachable(hashes, edges) == smallest_reachable(
        hashes, close_pairs(hashes, distance)
    )


def test_handles_null_and_duplicate_keys(spark, any_size):
    a, b, c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a),
        (7, b),
        (None, c),
        (None, c),
        (2, None),
        (1, ""),
        *[(9, b)] * 500,
    ]
    docs_df = with_clashing_columns(create_corpus_df(spark, "documents", rows))
    assignments = Counter(
        collect_rows(cluster_near_duplicates(docs_df).select("doc_id", "component_id"))
    )
    component_by_text = {a: 5, b: 7, c: None, None: 1, "": 1}
    assert assignments == Counter(
        (doc_id, component_by_text[text]) for doc_id, text in rows
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert Counter(collect_rows(deduped_df.select("doc_id", "text"))) == Counter(
        [(5, a), (7, b), (None, c), (1, "")]
    )
    assert_clashing_columns_preserved(deduped_df)


def test_most_unique_documents_are_not_shuffled(spark):
    text_expr = "sha2(string(if(id % 10 = 1, id - 1, id)), 256) AS text"
    docs_df = spark.range(0, 4000, 1, 4).selectExpr("id AS doc_id", text_expr)
    deduped_rows = collect_rows(
        drop_near_duplicates(docs_df).select("doc_id", spark_partition_id())
    )
    assert sorted(doc_id for doc_id, _ in deduped_rows) == [
        n for n in range(4000) if n % 10 != 1
    ]
    assert sum(partition != doc_id // 1000 for doc_id, partition in deduped_rows) < 60


def test_empty_input_returns_no_clusters(spark, tmp_path):
    assert queries.simhash_duplicates(spark, write_data_dir(tmp_path)).count() == 0

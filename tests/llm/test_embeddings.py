"""Tests for embedding nearest-neighbour search and near-duplicate clustering against an all-pairs comparison."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodatlas.llm import queries
from moodatlas.llm.binary_codes import HammingTables, learn_rotation
from moodatlas.llm.embedding_dedup import cluster_embeddings
from moodatlas.llm.id_lists import packed_ids, unpacked_ids
from moodatlas.llm.permutation_index import PermutationIndex
from moodatlas.llm.pivots import top_k_indices
from moodatlas.llm.vectors import unit
from tests.brute_force import smallest_reachable
from tests.llm.support import (
    write_data_dir,
    create_corpus_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_by_key, collect_rows, settings

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [-math.inf, 1.0, 0.0],
]


def pairwise_cosine_similarities(vectors) -> np.ndarray:
    unit_vectors = unit(np.array(vectors, np.float32).astype(float))
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def rotate_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def recall_at_k(
    results: list[tuple], cosines: np.ndarray, query_ids: range, k: int
) -> float:
    assert sorted(row[:2] for row in results) == [
        (query, rank + 1) for query in query_ids for rank in range(k)
    ]
    assert all(
        score == pytest.approx(cosines[query, neighbour], abs=1e-12)
        for query, _, neighbour, score in results
    )
    return np.mean(
        [
            (cosines[query] > cosines[query, neighbour]).sum() < k
            for query, _, neighbour, _ in results
        ]
    )


def test_recall_on_stored_embeddings(spark, data_dir):
    cosines = pairwise_cosine_similarities(
        [vector for _, vector, _ in sorted(read_table_rows(data_dir, "embeddings"))]
    )
    actual = collect_rows(queries.nearest_embeddings(spark, data_dir))
    assert recall_at_k(actual, cosines, range(0, len(cosines), 50), 5) >= 0.95


@given(st.integers(1, 700), st.integers(1, 40))
def test_top_k_indices_match_full_sort(n_columns, k):
    values = np.random.default_rng(n_columns).permuted(
        np.tile(np.linspace(-1, 1, n_columns), (3, 1)), axis=1
    )
    assert top_k_indices(values, k).tolist() == (-values).argsort()[:, :k].tolist()


@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300), min_size=1))
def test_packed_ids_round_trip_in_sorted_order(ids):
    assert unpacked_ids(packed_ids(np.array(ids, np.int64))).tolist() == sorted(ids)


def test_large_ids_with_small_deltas_pack_compactly():
    assert len(packed_ids(2**62 + 50_000 * np.arange(1000))) < 2100


def test_neighbours_do_not_depend_on_shards_or_batches(spark):
    vectors = np.random.default_rng(4).standard_normal((1500, 16))
    df = create_corpus_df(
        spark,
        "embeddings",
        [((n - 700) << 50, vector) for n, vector in enumerate(vectors.tolist())],
    )
    index = PermutationIndex.build(df)
    query_df = df.where("vec_id % 7 = 0")
    baseline = sorted(collect_rows(index.search(query_df, 5)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            sorted(collect_rows(index.search(query_df, 5, shard_components=1000)))
            == baseline
        )
    assert len(baseline) == 5 * query_df.count()


def test_recall_across_packs_and_shards_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    vectors = unit(rng.standard_normal((6000, 64)))
    vectors[::3] = rotate_vectors(np.tile(vectors[0], (2000, 1)), 0.995, rng)
    df = create_corpus_df(spark, "embeddings", list(enumerate(vectors.tolist())))
    index = PermutationIndex.build(df, pack_size=5000)
    actual = collect_rows(
        index.search(
            df.where("vec_id % 50 = 0"),
            5,
            queries_per_task=50,
            shard_components=100_000,
        )
    )
    assert (
        recall_at_k(
            actual, pairwise_cosine_similarities(vectors), range(0, 6000, 50), 5
        )
        >= 0.95
    )


def test_finds_nearest_neighbour_despite_nearby_dense_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = unit(rng.standard_normal((3000, 64)))
    vectors[1000:1100] = rotate_vectors(np.tile(vectors[1000], (100, 1)), 0.999, rng)
    vectors[:40] = rotate_vectors(np.tile(vectors[1000], (40, 1)), 0.45, rng)
    vectors[40:80] = rotate_vectors(vectors[:40], 0.6, rng)
    df = create_corpus_df(spark, "embeddings", list(enumerate(vectors.tolist())))
    actual = collect_rows(PermutationIndex.build(df).search(df.where("vec_id < 40"), 1))
    assert recall_at_k(actual, pairwise_cosine_similarities(vectors), range(40), 1) == 1


def test_query_reads_few_postings_and_packs(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 32))
    vectors = unit(
        centroids[np.arange(80_000) % 40] + 0.5 * rng.standard_normal((80_000, 32))
    )
    df = create_corpus_df(spark, "embeddings", list(enumerate(vectors.tolist())))
    index = PermutationIndex.build(df, pack_size=20_000)
    files = index.files.value[32]
    probe_orders = list(files.pivots.orders(vectors[:100], files.probes))
    assert (
        np.mean([np.diff(files.starts)[order].sum() for order in probe_orders])
        < len(vectors) / 10
    )
    assert (
        np.mean([len(files.packs_of_files(order)) for order in probe_orders])
        < files.starts[-1] / 20_000 / 4
    )

    actual = {
        (query, neighbour)
        for query, _, neighbour, _ in collect_rows(
            index.search(df.where("vec_id < 100"), 5)
        )
    }
    expected = (-vectors[:100] @ vectors.T).argsort()[:, 1:6]
    assert (
        np.mean(
            [
                (query, neighbour) in actual
                for query, neighbours in enumerate(expected)
                for neighbour in neighbours
            ]
        )
        >= 0.95
    )


def test_duplicate_vectors_are_indexed_once_and_ranked_by_smallest_key(spark):
    rows = [(n, [1, 0] if n % 3 else [1, n]) for n in range(1, 900)]
    df = create_corpus_df(spark, "embeddings", rows)
    index = PermutationIndex.build(df)
    assert index.prefixes.count() == 300
    actual = sorted(collect_rows(index.search(df.where("vec_id % 3 > 0"), 3)))
    duplicate_ids = [n for n, _ in rows if n % 3]
    expected_neighbours = {
        n: [m for m in duplicate_ids[:4] if m != n][:3] for n in duplicate_ids
    }
    assert actual == [
        (n, rank, m, 1.0)
        for n in duplicate_ids
        for rank, m in enumerate(expected_neighbours[n], 1)
    ]


def test_only_vectors_of_equal_dimension_are_compared(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected_neighbours = []
    expected_clusters = []
    for dimension, count in [(8, 150), (4, 3), (5, 1), (300, 8)]:
        vectors = unit(rng.standard_normal((count, dimension)))
        vectors[1::2] = rotate_vectors(vectors[: count - 1 : 2], 0.97, rng)
        cosines, offset = pairwise_cosine_similarities(vectors), len(rows)
        roots = smallest_reachable(range(count), np.argwhere(cosines >= 0.93).tolist())
        for n, vector in enumerate(vectors.tolist()):
            rows.append((offset + n, vector, 0))
            neighbours = (-cosines[n]).argsort()[: min(2, count - 1)].tolist()
            expected_neighbours += [
                (offset + n, rank, offset + m, cosines[n, m].item())
                for rank, m in enumerate(neighbours, 1)
            ]
            expected_clusters.append(
                (
                    offset + n,
                    (cosines[n] >= 0.93).sum(),
                    offset + roots[n],
                    roots[n] == n,
                )
            )
    df = create_corpus_df(spark, "embeddings", rows)
    assert_rows_equal(
        PermutationIndex.build(df, pivots_per_root=3).search(df, 2), expected_neighbours
    )
    assert_rows_equal(
        cluster_embeddings(df, 0.93, recall=1 - 1e-7, sample_size=60), expected_clusters
    )


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    rows = [
        (0, [1, 0, 0]),
        (9, [2, 0, 0]),
        (9, [2, 0, 0]),
        (4, [1, 0, 0]),
        (2, [-1, 0, 0]),
        (None, [1, 0, 0]),
    ]
    df = with_clashing_columns(
        create_corpus_df(spark, "embeddings", [*rows, *enumerate(INVALID_VECTORS, 50)])
    )
    actual = PermutationIndex.build(df).search(
        df.where("vec_id = 0 OR vec_id >= 50"), 5
    )
    assert_rows_equal(actual, [(0, 1, 4, 1.0), (0, 2, 9, 1.0), (0, 3, 2, -1.0)])


def test_duplicate_key_resolves_to_same_vector_regardless_of_row_order(spark):
    rows = [
        (1, [1, 0], 0),
        (1, [0, 1], 0),
        (1, None, 0),
        (2, [1, 0.1], 0),
        (3, [0.1, 1], 0),
    ]
    results = [
        sorted(
            collect_rows(
                cluster_embeddings(
                    create_corpus_df(spark, "embeddings", rows[::step]), 0.93
                )
            )
        )
        for step in (1, -1)
    ]
    assert results[0] == results[1] and sorted(
        n_links for _, n_links, *_ in results[0]
    ) == [0, 1, 1]


def test_rotation_reduces_quantisation_loss_and_balances_bits():
    points = np.random.default_rng(0).standard_normal((2000, 16)) * np.geomspace(
        0.2, 2, 16
    )
    initial, fitted = (
        learn_rotation(points, np.random.default_rng(1), steps) for steps in (0, 20)
    )
    assert fitted @ fitted.T == pytest.approx(np.eye(16), abs=1e-9)
    assert np.abs(points @ fitted).sum() > np.abs(points @ initial).sum()
    skewed_vectors = unit(points + 2)
    tables = HammingTables.untrained(16, 2000, 8192, 0.93, 0.99).fitted(
        skewed_vectors, 0.93, 0.99, 0
    )
    assert np.bitwise_count(
        tables.substrings(skewed_vectors)
    ).mean() / tables.width == pytest.approx(0.5, abs=0.03)


def test_probing_emits_each_candidate_pair_exactly_once():
    rng = np.random.default_rng(0)
    tables = HammingTables.untrained(6, 300, 300, 0.93, 0.99)
    codes = tables.substrings(unit(rng.standard_normal((300, 6))))
    group_ids = rng.integers(0, 50, 300)
    assert (tables.unpacked(tables.packed(codes)) == codes[:, : tables.carried]).all()
    hamming_distances = np.bitwise_count(codes[:, None] ^ codes)
    is_candidate = (hamming_distances <= 2).any(axis=2) & (
        hamming_distances[:, :, : tables.carried].sum(axis=2) <= tables.radius
    )
    chunks = (
        chunk
        for n in range(tables.count)
        for chunk in tables.close_pairs(n, codes[:, n], group_ids, codes)
    )
    actual = sorted([a, b] for chunk in chunks for a, b in zip(*chunk))
    assert (
        actual
        == np.argwhere(is_candidate & (group_ids[:, None] < group_ids)).tolist()
        != []
    )


def test_hash_table_count_stays_small_for_large_label_groups():
    counts = [
        HammingTables.untrained(64, n_rows, 8192, 0.93, 0.99).count
        for n_rows in (5000, 10**6, 10**9)
    ]
    assert counts[0] <= 8 and counts[1] <= 16 and counts[2] <= 70


def test_finds_pairs_just_above_threshold_and_none_below(spark, tmp_path):
    rng = np.random.default_rng(0)
    originals = unit(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            originals,
            rotate_vectors(
                originals, np.repeat([[0.9301], [0.9299]], 1000, axis=0), rng
            ),
        ]
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    actual = collect_by_key(
        queries.embedding_duplicates(spark, write_data_dir(tmp_path, embeddings=rows)),
        "vec_id",
    )
    assert (
        np.mean(
            [tuple(actual[n + 2000]) == (n + 2000, 1, n, False) for n in range(1000)]
        )
        >= 0.97
    )
    assert all(
        tuple(actual[n]) == (n, 0, n, True)
        for n in [*range(1000, 2000), *range(3000, 4000)]
    )


@pytest.mark.parametrize("dimension", [8, 64])
def test_dense_clusters_and_chains_match_brute_force(spark, dimension):
    rng = np.random.default_rng(dimension)
    background = unit(rng.standard_normal((300, dimension)))
    dense_cluster = rotate_vectors(np.tile(background[0], (400, 1)), 0.997, rng)
    diffuse_cluster = rotate_vectors(
        np.tile(background[0], (80, 1)), rng.uniform(0.9, 0.99, (80, 1)), rng
    )
    chain = [background[1:2]]
    for _ in range(12):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    vectors = rng.permutation(
        np.vstack(
            [
                background,
                dense_cluster,
                diffuse_cluster,
                *chain,
                np.tile(diffuse_cluster[:2], (150, 1)),
            ]
        )
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (pairwise_cosine_similarities(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    df = create_corpus_df(
        spark,
        "embeddings",
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "90"}):
        actual = cluster_embeddings(df, 0.93, recall=1 - 1e-7, cell_rows=32)
        assert sorted(collect_rows(actual)) == [
            (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in sorted(roots)
        ]


def test_invalid_vectors_and_null_labels_form_singleton_clusters(spark):
    rows = [
        (1, [1, 0, 0], 7),
        (1, [1, 0, 0], 7),
        (2, [3, 0.1, 0], 7),
        (3, [1, 0, 0], 8),
        (None, [1, 0, 0], 7),
    ]
    singletons = [
        (4, [1, 0, 0], None),
        (5, [1, 0, 0], None),
        *((n, v, 7) for n, v in enumerate(INVALID_VECTORS * 2, 10)),
    ]
    actual = cluster_embeddings(
        with_clashing_columns(create_corpus_df(spark, "embeddings", rows + singletons)),
        0.93,
    )
    assert_rows_equal(
        actual,
        [
            (1, 1, 1, True),
            (2, 1, 1, False),
            (3, 0, 3, True),
            *((n, 0, n, True) for n, *_ in singletons),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, None, 1)], [(0, [2.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, tmp_path, rows):
    input_dir = write_data_dir(tmp_path, embeddings=rows)
    assert queries.nearest_embeddings(spark, input_dir).count() == 0
    assert collect_rows(queries.embedding_duplicates(spark, input_dir)) == [
        (0, 0, 0, True)
    ] * len(rows)

"""Tests for spanning forests, Bloom filters and bounded sampling."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from moodatlas.llm.components import spanning_edges
from moodatlas.llm.frames import BloomFilter, bounded_sample
from tests.brute_force import smallest_reachable
from tests.support import get_physical_plan, collect_rows


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_point_to_smallest_node_in_component(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    expected = smallest_reachable(set(endpoints.ravel().tolist()), edges)
    assert dict(zip(*spanning_edges(*endpoints.T))) == {
        a: b for a, b in expected.items() if a != b
    }


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_no_shuffle(spark):
    df = spark.range(30_000)
    bloom_filter = BloomFilter(spark.range(0, 30_000, 10), "id")
    positives, negatives = (
        {n for n, in collect_rows(filter_fn(df))}
        for filter_fn in (bloom_filter.doubtful, bloom_filter.clear)
    )
    assert (
        set(range(0, 30_000, 10)) <= positives == set(range(30_000)) - negatives
        and len(positives) < 3300
    )
    assert "hashpartitioning" not in get_physical_plan(bloom_filter.clear(df))


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_rows(bounded_sample(spark.range(0, 5000, 1, n_partitions), 50, "id", 3))
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
    assert bounded_sample(spark.range(20), 50, "id", 3).count() == 20

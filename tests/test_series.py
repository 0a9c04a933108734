"""Tests for packed series: shuffle volume after packing and consistent results across code paths."""

import math

import numpy as np
import pytest

from moodatlas.operators import series
from moodatlas.operators.autocorrelation import autocorrelation
from moodatlas.operators.chains import trace
from moodatlas.operators.density import density_curve
from moodatlas.operators.draw_summaries import chain_densities, curves_with_intervals
from moodatlas.operators.intervals import highest_density_intervals
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.series import pack_series, sort_group_values
from moodatlas.session import ROWS_PER_TASK_KEY, SHUFFLE_PARTITIONS_KEY
from tests import brute_force
from tests.support import assert_rows_equal, settings, measure_shuffle_bytes

CHAIN_KEY = ["fit_id", "chain"]
NUM_DRAWS = 240_000
# Total size of the synthetic chain values, which are incompressible.
VALUE_BYTES = 8 * NUM_DRAWS


def generate_chains(spark, num_iters):
    """Return a packed series with four chains per fit and ``num_iters`` draws per chain."""
    draws_df = spark.range(NUM_DRAWS).selectExpr(
        f"id div {4 * num_iters} AS fit_id",
        "id % 4 AS chain",
        f"id div 4 % {num_iters} AS iter",
        "sin(id) AS value",
    )
    return pack_series(draws_df, CHAIN_KEY)


@pytest.fixture
def odd_chains(spark):
    """Return a DataFrame of edge-case draws and the valid values for each chain.

    Covers single-block and multi-block chains, null keys, null and non-finite values, duplicate rows
    and a single-draw chain.
    """
    rows = [(1, 1, i, math.sin(i)) for i in range(40)] + [
        (1, 2, 9000 * i, math.cos(i)) for i in range(40)
    ]
    rows += [(2, 1, i // 2, float(i // 2 % 7)) for i in range(60)] + [
        (3, 1, 5, 0.5),
        (4, 1, 1, -0.0),
        (4, 1, 2, 0.0),
    ]
    rows += [
        (None, 1, 1, 1.0),
        (1, None, 1, 1.0),
        (1, 1, 50, None),
        (1, 1, 51, math.nan),
        (5, 1, 1, math.inf),
    ]
    valid_values = {}
    for fit_id, chain, _, value in rows[:-5]:
        valid_values.setdefault((fit_id, chain), []).append(value)
    draws_df = spark.createDataFrame(
        rows, "fit_id bigint, chain int, iter bigint, value double"
    )
    return draws_df, {key: np.array(values) for key, values in valid_values.items()}


@pytest.fixture(params=[series._SLOTS, 2, 1])
def any_slots(request, monkeypatch):
    """Vary the slot count. With few slots, single-block chains are treated as multi-block chains."""
    monkeypatch.setattr(series, "_SLOTS", request.param)


def test_single_block_chain_is_not_split_across_batches(spark):
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        assert [
            row.n for row in generate_chains(spark, 30_000).blocks.select("n").collect()
        ] == [30_000] * 8


def test_blocks_respect_size_limit_with_duplicate_iterations(spark):
    draws_df = spark.range(140_000).selectExpr(
        "1 AS fit_id", "1 AS chain", "7L AS iter", "sin(id) AS value"
    )
    assert_rows_equal(
        pack_series(draws_df, CHAIN_KEY).blocks.select("n"),
        [(65_536,), (65_536,), (8_928,)],
    )


@pytest.mark.parametrize("table", [trace, autocorrelation])
def test_single_block_chains_are_not_reshuffled(spark, table):
    chains = generate_chains(spark, 20_000)
    assert measure_shuffle_bytes(spark, lambda: table(chains)) < VALUE_BYTES / 20


def test_multi_block_chains_reuse_precomputed_positions(spark):
    draws_df = spark.range(NUM_DRAWS).selectExpr(
        "1 AS fit_id", "1 AS chain", "id AS iter", "sin(id) AS value"
    )
    chains = pack_series(draws_df, CHAIN_KEY).placed_once()
    assert measure_shuffle_bytes(spark, lambda: trace(chains)) == 0
    assert trace(chains).where("draw_no = iter + 1").count() == NUM_DRAWS


def test_edge_case_trace_and_autocovariance_match_reference_on_both_paths(
    odd_chains, any_slots
):
    draws_df, valid_values = odd_chains
    chains = pack_series(draws_df, CHAIN_KEY).placed_once()
    expected_trace = [
        (*key, i + 1, value)
        for key, x in valid_values.items()
        for i, value in enumerate(x)
    ]
    assert_rows_equal(trace(chains).drop("iter"), expected_trace)
    expected_autocovariances = [
        (*key, lag, (x - x.mean())[lag:] @ (x - x.mean())[: len(x) - lag] / len(x))
        for key, x in valid_values.items()
        for lag in range(min(len(x) - 1, int(10 * math.log10(len(x)))) + 1)
    ]
    assert_rows_equal(autocorrelation(chains).drop("acf"), expected_autocovariances)


def test_transforming_series_invalidates_precomputed_positions(odd_chains):
    chains = pack_series(odd_chains[0], CHAIN_KEY).placed_once()
    assert_rows_equal(trace(chains.where("fit_id = 3")), [(3, 1, 5, 1, 0.5)])
    concatenated_df = trace(chains.end_to_end(["fit_id"])).where("fit_id = 1")
    assert_rows_equal(concatenated_df.select("draw_no"), [(i + 1,) for i in range(80)])


def test_outputs_are_empty_without_valid_draws(odd_chains):
    chains = pack_series(odd_chains[0].where("fit_id = 5"), CHAIN_KEY).placed_once()
    assert (
        trace(chains).isEmpty()
        and autocorrelation(chains).isEmpty()
        and chain_densities(chains).isEmpty()
    )


def test_single_block_chains_are_sorted_without_shuffling_values(spark):
    chains = generate_chains(spark, 20_000)
    assert (
        measure_shuffle_bytes(
            spark, lambda: sort_group_values(chains, CHAIN_KEY).counts
        )
        < VALUE_BYTES / 20
    )


def test_small_pooled_groups_are_shuffled_once_as_packed_blocks(spark):
    chains = generate_chains(spark, 15_000)
    assert (
        measure_shuffle_bytes(
            spark, lambda: sort_group_values(chains, ["fit_id"]).counts
        )
        < 1.05 * VALUE_BYTES
    )


def test_large_pooled_group_of_short_chains_is_split_across_blocks(spark):
    blocks_df = sort_group_values(generate_chains(spark, 60_000), ["fit_id"]).placed
    block_sizes = [row.n for row in blocks_df.select("own.n").collect()]
    assert sum(block_sizes) == NUM_DRAWS and max(block_sizes) <= 65_536


def test_attaching_intervals_does_not_shuffle_density_curves(spark):
    sorted_values = sort_group_values(generate_chains(spark, 1000), CHAIN_KEY)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        curve_bytes = measure_shuffle_bytes(spark, lambda: density_curve(sorted_values))
        hdi_bytes = measure_shuffle_bytes(
            spark, lambda: highest_density_intervals(sorted_values)
        )
        assert measure_shuffle_bytes(
            spark, lambda: curves_with_intervals(sorted_values)
        ) < 1.1 * (curve_bytes + hdi_bytes)


@pytest.mark.parametrize(("size", "points"), [(0, 0), (1, 0), (2, 512)])
def test_ungrouped_density_curve_requires_at_least_two_values(spark, size, points):
    assert (
        len(
            curves_with_intervals(
                compute_distribution(spark.range(size), "id")
            ).collect()
        )
        == points
    )


def reference_density_curves(groups):
    return [
        (*key, point, x, density, *brute_force.highest_density_interval(values, 0.95))
        for key, values in groups.items()
        if len(values) > 1
        for point, (x, density) in enumerate(
            zip(*brute_force.density(values, brute_force.bandwidth(values)))
        )
    ]


def test_edge_case_chain_densities_match_reference_on_both_paths(odd_chains, any_slots):
    draws_df, valid_values = odd_chains
    assert_rows_equal(
        chain_densities(pack_series(draws_df, CHAIN_KEY)),
        reference_density_curves(valid_values),
    )


@pytest.mark.parametrize("limit", ["79", "80"])
def test_pooled_densities_match_reference_at_rows_per_task_boundary(
    spark, odd_chains, any_slots, limit
):
    draws_df, valid_values = odd_chains
    pooled = {
        (fit,): np.concatenate([x for key, x in valid_values.items() if key[0] == fit])
        for fit, _ in valid_values
    }
    with settings(spark, {ROWS_PER_TASK_KEY: limit}):
        curves_df = curves_with_intervals(
            sort_group_values(pack_series(draws_df, CHAIN_KEY), ["fit_id"])
        )
        assert_rows_equal(curves_df.drop("bandwidth"), reference_density_curves(pooled))


def test_sorted_values_have_no_negative_zero(odd_chains, any_slots):
    sorted_values = sort_group_values(pack_series(odd_chains[0], CHAIN_KEY), CHAIN_KEY)
    assert sorted_values.size == sum(map(len, odd_chains[1].values()))
    assert [
        str(row.value) for row in sorted_values.counts.where("fit_id = 4").collect()
    ] == ["0.0", "0.0"]

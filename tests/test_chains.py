"""Tests for MCMC diagnostics against NumPy references, on the standard draws and synthetic edge cases."""

import logging
import math
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from moodatlas.jobs.diagnostics import diagnose_chains, summarise_draws
from moodatlas.operators.chains import to_matrix, trace
from moodatlas.operators.draw_summaries import posterior_summary
from moodatlas.operators.series import pack_series, sort_group_values
from moodatlas.plans import draws, draws_sql
from moodatlas.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from moodatlas.sources.folders import read_tables
from moodatlas.sources.tables import table_path
from tests import brute_force
from tests.samples import group_draws
from tests.support import assert_rows_equal, read_pandas_table, run_sql, settings


def generate_ar_series(rng, length, ar_coefficient):
    values = rng.normal(size=length)
    for i in range(1, length):
        values[i] += ar_coefficient * values[i - 1]
    return values


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write long, sparse, constant, linear, tiny and unconverged chains in random row order, with non-finite values."""
    rng = np.random.default_rng(11)
    fits = [
        [generate_ar_series(rng, 33_000, 0.5)],
        [
            generate_ar_series(rng, length, 0.9) + 3e4 + shift
            for length, shift in [(260, 0), (300, 0), (280, 9)]
        ],
        [np.full(60, 0.1), np.full(60, 0.7)],
        [1000 + 37.1 * np.arange(90), np.append(np.full(70, 0.3), rng.normal(size=20))],
        [np.tile([0.0, 1.0], 30), np.tile([2.0, 3.0], 30)],
        [np.array([0.5]), np.array([0.1, 0.2]), np.array([0.3, 0.1, 0.9])],
        [
            np.array([1, math.nan, 2, 4, math.inf, 3]),
            np.array([2.0, 4, 6, 9]),
            np.array([math.nan]),
        ],
    ]
    frames = [
        pd.DataFrame(
            {
                "iter": np.cumsum(rng.integers(1, 10 ** (1 + fit_id), len(x))) - 70_000,
                "value": x,
            }
        ).assign(fit_id=fit_id, param="mu", chain=np.int32(3 * chain - 1))
        for fit_id, chains in enumerate(fits)
        for chain, x in enumerate(chains)
    ]
    output_dir = tmp_path_factory.mktemp("awkward")
    pd.concat(frames).sample(frac=1, random_state=0).to_parquet(
        output_dir / "draws.parquet", index=False
    )
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request, spark):
    """Yield each data directory, forcing the large-table code paths for the edge-case draws."""
    overrides = (
        {BROADCAST_BYTES_KEY: "0", ROWS_PER_TASK_KEY: "500"}
        if request.param == "awkward_dir"
        else {}
    )
    with settings(spark, overrides):
        yield request.getfixturevalue(request.param)


def read_chains_by_parameter(folder):
    chains_by_param = defaultdict(list)
    for (fit, param, _), series in group_draws(
        read_pandas_table(folder, "draws"), "fit_id", "param", "chain"
    ).items():
        chains_by_param[fit, param].append(series)
    return chains_by_param


@pytest.mark.parametrize(
    "name", ["draw_trace", "draws_wide", "draws_long", "chain_autocorrelation"]
)
def test_edge_case_chains_preserve_iteration_order(spark, awkward_dir, name):
    assert_rows_equal(
        getattr(draws, name)(spark, awkward_dir),
        run_sql(awkward_dir, getattr(draws_sql, name.upper())),
    )


def test_effective_sample_size_matches_reference(spark, folder):
    series = group_draws(read_pandas_table(folder, "draws"), "fit_id", "param", "chain")
    expected = [
        (*key, len(x), *brute_force.effective_sample_size(x))
        for key, x in series.items()
    ]
    assert_rows_equal(draws.chain_effective_size(spark, folder), expected, rel=1e-8)


def test_effective_sample_size_of_ar1_process_matches_theory(spark, awkward_dir):
    chain = draws.chain_effective_size(spark, awkward_dir).where("fit_id = 0").first()
    assert chain.ess == pytest.approx(chain.n / 3, rel=0.1)


def test_scale_reduction_curve_matches_reference(spark, folder):
    expected = []
    for key, chains in read_chains_by_parameter(folder).items():
        n = min(map(len, chains))
        num_points = min(50, n - 50)
        for length in {
            n,
            *(51 + j * ((n - 50) // num_points) for j in range(num_points)),
        }:
            expected.append(
                (*key, length, *brute_force.scale_reduction(chains, length))
            )
    actual = draws.scale_reduction_curve(spark, folder).toArrow()
    assert_rows_equal(actual.drop_columns("psrf_upper"), [row[:-1] for row in expected])
    assert_rows_equal(actual, expected, rel=1e-6)


def test_convergence_report_matches_reference(spark, folder):
    expected = []
    for key, chains in read_chains_by_parameter(folder).items():
        pooled = np.concatenate(chains)
        ess = sum(brute_force.effective_sample_size(x)[1] for x in chains)
        mcse = pooled.std(ddof=1) / math.sqrt(ess) if ess else None
        psrf, _ = brute_force.scale_reduction(chains, min(map(len, chains)))
        display_values = round(ess, 1), mcse and float(f"{mcse:.3g}")
        expected.append(
            (*key, len(chains), len(pooled), ess, mcse, psrf, *display_values)
        )
    assert_rows_equal(draws.chain_diagnostics(spark, folder), expected, rel=1e-8)


def test_draw_summary_matches_reference(spark, folder):
    expected = []
    for key, x in group_draws(
        read_pandas_table(folder, "draws"), "fit_id", "param"
    ).items():
        stats = (
            brute_force.effective_sample_size(x)[1],
            x.mean(),
            np.median(x),
            brute_force.mode(x),
        )
        rope = (
            -0.05,
            0.05,
            np.mean(x <= -0.05),
            np.mean(abs(x) < 0.05),
            np.mean(x >= 0.05),
        )
        xlim = min(x.min(), -0.05), max(x.max(), 0.05)
        expected.append(
            (
                *key,
                *stats,
                0.95,
                *brute_force.highest_density_interval(x, 0.95),
                0,
                np.mean(x > 0),
                *rope,
                *xlim,
            )
        )
    assert_rows_equal(draws.draw_summary(spark, folder), expected, rel=1e-8)


def test_omitted_thresholds_yield_nulls(spark, awkward_dir):
    row = (
        summarise_draws(spark, table_path(awkward_dir, "draws"), mass=0.5)
        .where("fit_id = 6")
        .first()
    )
    assert row[6:] == (0.5, 2.0, 4.0, *[None] * 7, 1.0, 9.0)


def test_plot_labels_are_rounded_for_display(spark, awkward_dir):
    assert_rows_equal(
        draws.posterior_plot_labels(spark, awkward_dir, "mean")
        .where("fit_id IN (4, 6)")
        .drop("param"),
        [
            (
                4,
                "mean = 1.5",
                "95.0% HDI 0.0 to 3.0",
                "25.0% < 0.0 < 75.0%",
                "0.0% < -0.05 < 25.0% < 0.05 < 75.0%",
            ),
            (
                6,
                "mean = 3.88",
                None,
                "0.0% < 0.0 < 100.0%",
                "0.0% < -0.05 < 0.0% < 0.05 < 100.0%",
            ),
        ],
    )


def test_diagnostics_job_logs_warning_and_writes_tables(
    spark, awkward_dir, tmp_path, caplog
):
    with caplog.at_level(logging.WARNING):
        diagnose_chains(spark, table_path(awkward_dir, "draws"), "mu", str(tmp_path))
    assert "undefined for 3 of 7 parameters" in caplog.text
    tables = read_tables(spark, str(tmp_path))
    assert set(tables) == {
        "report",
        "trace",
        "autocorrelation",
        "scale_reduction",
        "chain_density",
    }
    assert not any(df.isEmpty() for df in tables.values())


def test_convergence_report_always_writes_detail_tables(spark, awkward_dir, caplog):
    draws.chain_diagnostics(spark, awkward_dir)
    tables = read_tables(spark, re.search(r"writing to (\S+)", caplog.text)[1])
    assert_rows_equal(
        tables["trace"].where("param = 'mu'").drop("param"),
        run_sql(awkward_dir, draws_sql.DRAW_TRACE),
    )
    assert_rows_equal(
        tables["autocorrelation"], draws.chain_autocorrelation(spark, awkward_dir)
    )
    assert_rows_equal(
        tables["scale_reduction"], draws.scale_reduction_curve(spark, awkward_dir)
    )
    assert_rows_equal(tables["chain_density"], draws.chain_density(spark, awkward_dir))


def test_chain_with_sparse_iterations_is_split_across_tasks(spark, as_if_huge):
    draws_df = spark.range(40_000).selectExpr(
        "1 AS fit_id",
        "'mu' AS param",
        "1 AS chain",
        "id * 1000000 AS iter",
        "double(id % 3 > 0) * id AS value",
    )
    chains = pack_series(draws_df, ["fit_id", "chain"])
    for blocks_df in (chains.placed(), sort_group_values(chains, ["fit_id"]).placed):
        block_sizes = [row.n for row in blocks_df.select("own.n").collect()]
        assert len(block_sizes) <= 8 and max(block_sizes) < 25_000
    assert trace(chains).where("draw_no = iter / 1000000 + 1").count() == 40_000
    assert (
        to_matrix(draws_df, ["fit_id"], {"mu": "mu"})
        .where("row_no = iter / 1000000 + 1")
        .count()
        == 40_000
    )


def test_draws_are_scanned_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    draws_df = spark.range(500).selectExpr(
        "1 AS fit_id",
        "'mu' AS param",
        "id % 2 AS chain",
        "id AS iter",
        "sin(id) AS value",
    )
    source_df = draws_df.mapInArrow(count_rows, draws_df.schema)
    chains = pack_series(source_df, ["fit_id", "chain"])
    assert trace(chains).count() == 500
    assert posterior_summary(chains, sort_group_values(chains, ["fit_id"])).count() == 1
    assert rows_read.value == 500
    assert (
        len(to_matrix(source_df, ["fit_id"], {"mu": "mu"}).collect())
        == 500
        == rows_read.value - 500
    )


def test_smooth_curve_uses_double_bandwidth(spark, awkward_dir):
    curves = (
        draws.posterior_smooth_curve(spark, awkward_dir).toPandas().sort_values("point")
    )
    for (fit_id, param), values in group_draws(
        read_pandas_table(awkward_dir, "draws"), "fit_id", "param"
    ).items():
        curve, bw = curves[
            (curves.fit_id == fit_id) & (curves.param == param)
        ], 2 * brute_force.bandwidth(values)
        x, density = brute_force.density(values, bw)
        assert curve.bandwidth.tolist() == pytest.approx([bw] * 512)
        assert curve.x.tolist() == pytest.approx(
            x
        ) and curve.density.tolist() == pytest.approx(density)
        hdi_bounds = [
            None if pd.isna(bound) else bound
            for bound in curve[["hdi_low", "hdi_high"]].iloc[0]
        ]
        assert tuple(hdi_bounds) == brute_force.highest_density_interval(values, 0.95)


def test_rejects_draws_with_missing_column(spark, awkward_dir, tmp_path):
    draws_df = spark.read.parquet(table_path(awkward_dir, "draws")).limit(5)
    for column in draws_df.columns:
        draws_df.drop(column).write.parquet(f"{tmp_path}/{column}")
        with pytest.raises(ValueError, match=f"lacks the columns {column}"):
            summarise_draws(spark, f"{tmp_path}/{column}")


def test_parameter_and_chain_filters_require_exact_match(spark, awkward_dir):
    assert {
        row.chain for row in draws.draw_trace(spark, awkward_dir, chain=2).collect()
    } == {2}
    with pytest.raises(ValueError, match="'MU'"):
        draws.draw_trace(spark, awkward_dir, "MU")
    with pytest.raises(ValueError, match="'nu'"):
        diagnose_chains(spark, table_path(awkward_dir, "draws"), "nu")


def test_histogram_with_explicit_breaks_matches_reference_counts(spark, data_dir):
    pooled = group_draws(read_pandas_table(data_dir, "draws"), "fit_id", "param")
    bins = draws.posterior_histogram_breaks(spark, data_dir).collect()
    assert len(bins) == len(pooled) * (len(draws.COMPARISON_BREAKS) - 1)
    for row in bins:
        x = pooled[row.fit_id, row.param]
        assert (
            row.n
            == (
                (x >= row.bin_low if row.bin == 1 else x > row.bin_low)
                & (x <= row.bin_high)
            ).sum()
        )

"""Test tail probabilities against closed forms, published tables and numerical integration."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodatlas.functions import tails
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def call_with_scalars(func, *args):
    return func(*(np.array([arg], dtype=float) for arg in args))[0]


@deterministic_settings
@given(st.floats(0, 1200), st.integers(1, 60))
def test_chi_squared_tail_with_even_dof_matches_poisson_sum(statistic, half_df):
    terms = np.cumprod(
        [math.exp(-statistic / 2), *(statistic / 2 / k for k in range(1, half_df))]
    )
    assert call_with_scalars(
        tails.chi_squared_tail, statistic, 2 * half_df
    ) == pytest.approx(terms.sum(), rel=1e-10, abs=0)


@deterministic_settings
@given(st.floats(0, 1200))
def test_chi_squared_tail_with_one_dof_matches_normal_tail(statistic):
    expected = math.erfc(math.sqrt(statistic / 2))
    assert call_with_scalars(tails.chi_squared_tail, statistic, 1) == pytest.approx(
        expected, rel=1e-10, abs=0
    )


@deterministic_settings
@given(st.floats(0, 500), st.floats(0, 13))
def test_f_tail_with_two_numerator_dof_matches_closed_form(statistic, log10_df):
    df = 10**log10_df
    expected = math.exp(-df / 2 * math.log1p(2 * statistic / df))
    assert call_with_scalars(tails.f_tail, statistic, 2, df) == pytest.approx(
        expected, rel=1e-7, abs=0
    )


@deterministic_settings
@given(st.integers(1, 900), st.floats(0.3, 12))
def test_f_quantile_matches_numerical_integration(df1, log10_df2):
    quantile = call_with_scalars(tails.f_quantile, 0.975, df1, 10**log10_df2)
    tail_probability = np.interp(
        math.log(quantile), *brute_force.f_tail_curve(df1, 10**log10_df2)
    )
    assert tail_probability == pytest.approx(0.025, rel=1e-4)


def test_handles_extreme_inputs():
    assert (
        call_with_scalars(tails.chi_squared_tail, 1400, 2)
        == call_with_scalars(tails.f_tail, 1e9, 50, 1e4)
        == 0
    )
    assert call_with_scalars(tails.f_quantile, 0.975, 2, math.inf) == pytest.approx(
        -math.log(0.025)
    )


# Upper 5% points of the studentised range, from Harter's tables: number of means, degrees of freedom, critical value.
@pytest.mark.parametrize(
    ("means", "df", "point"),
    [
        (2, 1, 17.969),
        (3, 10, 3.877),
        (10, 2, 13.988),
        (20, 120, 5.126),
        (50, 1e12, 5.646),
        (100, 1, 79.98),
    ],
)
def test_studentised_range_matches_published_tables(means, df, point):
    assert call_with_scalars(
        tails.studentised_range_quantile, 0.95, means, df
    ) == pytest.approx(point, rel=3e-4)
    assert call_with_scalars(
        tails.studentised_range_tail, point, means, df
    ) == pytest.approx(0.05, abs=1e-4)

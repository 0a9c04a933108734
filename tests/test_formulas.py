"""Test the scalar SQL expressions."""

import datetime
import math
from statistics import NormalDist

from moodatlas.functions import numeric, times
from tests.samples import create_jvm_df
from tests.support import assert_rows_equal


def evaluate_formula(spark, formula, values, data_type="double"):
    return create_jvm_df(
        spark, [(value,) for value in values], f"x {data_type}"
    ).selectExpr("x", formula)


def test_rounding_to_significant_digits(spark):
    values = [0.0, 1.125, -1.375, 12_350.0, 999.6, 0.000123456, 1e-300, 2.675, math.inf]
    expected = [(x, float(f"{x:.3g}")) for x in values if x != 2.675] + [
        (2.675, 2.68),
        (None, None),
    ]
    actual_df = evaluate_formula(
        spark, numeric.round_significant("x", 3), [*values, None]
    )
    assert_rows_equal(actual_df, expected, rel=0, tolerance=0)


def test_normal_cdf_matches_stdlib(spark):
    values = [z / 4 for z in range(-40, 41)] + [1e200, -1e200]
    expected = [(z, NormalDist().cdf(z)) for z in values]
    assert_rows_equal(
        evaluate_formula(spark, numeric.normal_cdf("x"), values),
        expected,
        tolerance=1.5e-7,
    )


def test_date_and_hour_truncation_use_utc(spark):
    timestamps = [
        datetime.datetime(2024, 3, 4, 23, 59, 59, 999_999, datetime.UTC),
        datetime.datetime(1969, 12, 31, 23, 59, 59, 500_000, datetime.UTC),
    ]
    assert_rows_equal(
        evaluate_formula(spark, times.utc_date("x"), timestamps, "timestamp"),
        [(t, t.date()) for t in timestamps],
    )
    expected_hours = [
        (t, t.replace(minute=0, second=0, microsecond=0)) for t in timestamps
    ]
    assert_rows_equal(
        evaluate_formula(spark, times.utc_hour("x"), timestamps, "timestamp"),
        expected_hours,
    )

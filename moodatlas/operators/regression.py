"""Ordinary least squares (OLS) regression of individual observations on group-level factors."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from moodatlas.functions.sql import named, quoted
from moodatlas.operators.correlation import drop_incomplete_rows
from moodatlas.operators.moments import SUM_OF_SQUARES, weighted_cross_product_sum

# Factors are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_ols_from_moments(
    moments_df: DataFrame, factor_cols: Sequence[str]
) -> DataFrame:
    """Fit an OLS regression on ``factor_cols`` from one row of moments and factors per group.

    The result equals an OLS fit to the individual observations of the groups whose factors are all
    finite. It has one row per ``term``, intercept first, with ``estimate``, ``std_error``, ``n`` and
    ``r_squared``. The estimate, standard error and R squared are null if there are too few
    observations, all values are equal, or the solution is not unique.
    """
    columns = [*(f"double({quoted(name)})" for name in factor_cols), "mean"]
    cross_product_exprs = [
        weighted_cross_product_sum("n", *pair)
        for pair in itertools.combinations_with_replacement(columns, 2)
    ]
    mean_exprs = [f"sum(n * {column}) / sum(n)" for column in columns]
    non_constant_checks = [f"min({column}) < max({column})" for column in columns[:-1]]
    stats_df = drop_incomplete_rows(moments_df, factor_cols).agg(
        *named(
            n="coalesce(sum(n), 0)",
            varies=" AND ".join(
                [*non_constant_checks, "min(min_value) < max(max_value)"]
            ),
            within=f"sum({SUM_OF_SQUARES})",
            centres=f"array({', '.join(mean_exprs)})",
            products=f"array({', '.join(cross_product_exprs)})",
        )
    )
    terms = ["intercept", *factor_cols]

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            estimate, std_error, r_squared = (
                pa.array(x, from_pandas=True) for x in _solve_ols(row, len(terms))
            )
            yield pa.record_batch(
                [terms, estimate, std_error, [row["n"]] * len(terms), r_squared],
                names=["term", "estimate", "std_error", "n", "r_squared"],
            )

    return stats_df.mapInArrow(
        solve_batches,
        "term string, estimate double, std_error double, n long, r_squared double",
    )


def symmetric_matrix(upper_triangle: Sequence[float], size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_ols(stats: dict, num_terms: int) -> np.ndarray:
    """Return the estimate, standard error and R squared for each term, or NaN where undefined."""
    nan_result = np.full((3, num_terms), np.nan)
    if stats["n"] <= num_terms or not stats["varies"]:
        return nan_result
    cross_products = symmetric_matrix(stats["products"], num_terms)
    scales = np.sqrt(np.diag(cross_products)[:-1])
    correlation = cross_products[:-1, :-1] / np.outer(scales, scales)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return nan_result

    inverse = np.linalg.inv(correlation) / np.outer(scales, scales)
    slopes = inverse @ cross_products[:-1, -1]
    factor_means = np.array(stats["centres"][:-1])
    explained_ss = slopes @ cross_products[:-1, -1]
    total_ss = cross_products[-1, -1] + stats["within"]
    residual_variance = max(total_ss - explained_ss, 0) / (stats["n"] - num_terms)
    unscaled_variances = np.append(
        1 / stats["n"] + factor_means @ inverse @ factor_means, np.diag(inverse)
    )
    return np.array(
        [
            np.append(stats["centres"][-1] - slopes @ factor_means, slopes),
            np.sqrt(residual_variance * unscaled_variances),
            np.full(num_terms, min(explained_ss / total_ss, 1.0)),
        ]
    )

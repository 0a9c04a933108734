"""Pearson correlations. A correlation is null with fewer than two rows or a constant column."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit

from moodatlas.functions.numeric import clamp, finite_or_null, is_finite
from moodatlas.functions.sql import array_literal, named, quoted
from moodatlas.operators.moments import SUM_OF_SQUARES, weighted_cross_product_sum


def correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation matrix in long format (``var_a, var_b, n, r``) in a single pass.

    Each pair uses the ``n`` rows in which both columns are finite. For listwise deletion, apply
    :func:`drop_incomplete_rows` first.

    Column pairs are exploded within the scan stage, and each task emits one row per pair. A flat
    aggregate would need 15 buffers per pair, too many for whole-stage code generation.
    """
    num_cols = len(columns)
    pair_ids = array_literal(
        (
            a * num_cols + b
            for a, b in itertools.combinations_with_replacement(range(num_cols), 2)
        ),
        "int",
    )
    finite_values = ", ".join(
        f"double({finite_or_null(quoted(name))})" for name in columns
    )
    # Append a row of nulls so that empty input still produces a full matrix.
    padded_df = df if by else df.unionByName(df.sparkSession.range(1).drop("id"), True)
    a = f"int(_pair div {num_cols})"
    b = f"_pair % {num_cols}"
    r = clamp("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))", -1, 1)
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    column_names = lit(list(columns))
    return (
        padded_df.select(*by, *named(_cells=f"array({finite_values})"))
        .select("*", *named(_pair=f"explode({pair_ids})"))
        .select(*by, "_pair", *named(x=f"get(_cells, {a})", y=f"get(_cells, {b})"))
        .select(
            *by, "_pair", *named(x="if(y IS NULL, NULL, x)", y="if(x IS NULL, NULL, y)")
        )
        .groupBy(*by, "_pair")
        .agg(
            *named(
                a=a,
                b=b,
                n="count(x)",
                r=f"if({has_variance}, if({a} = {b}, 1, {r}), NULL)",
            )
        )
        .select("*", *named(first="explode(array_distinct(array(a, b)))"))
        .select(
            *by,
            get(column_names, col("first")).alias("var_a"),
            get(column_names, expr("a + b - first")).alias("var_b"),
            "n",
            "r",
        )
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep only the rows in which all ``columns`` are finite."""
    return df.where(" AND ".join(is_finite(quoted(name)) for name in columns))


def member_correlations(moments_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Correlate individual values with group-level ``factors``, given one row of moments per group.

    This is equivalent to joining the factors to every value. The result has one row per ``factor``,
    with ``r`` and the counts of values (``n``) and ``groups`` for which the factor is finite.
    """
    unpivoted_df = moments_df.select(
        "n",
        "mean",
        "sd",
        "min_value",
        "max_value",
        *named(**{name: f"double({finite_or_null(quoted(name))})" for name in factors}),
    ).unpivot(["n", "mean", "sd", "min_value", "max_value"], None, "factor", "x")
    xy, xx, yy = (
        weighted_cross_product_sum("n", *pair)
        for pair in (("x", "mean"), ("x", "x"), ("mean", "mean"))
    )
    r = f"try_divide({xy}, sqrt({xx} * ({yy} + sum({SUM_OF_SQUARES}))))"
    correlations_df = (
        unpivoted_df.where("x IS NOT NULL")
        .groupBy("factor")
        .agg(
            *named(
                n="sum(n)",
                groups="int(count(*))",
                r=f"if(min(x) < max(x) AND min(min_value) < max(max_value), {clamp(r, -1, 1)}, NULL)",
            )
        )
    )
    all_factors_df = moments_df.sparkSession.tvf.explode(lit(list(factors))).toDF(
        "factor"
    )
    return all_factors_df.join(correlations_df, "factor", "left").fillna(
        0, ["n", "groups"]
    )

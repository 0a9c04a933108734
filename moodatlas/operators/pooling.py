"""Pool estimates and standard errors across multiple imputations using Rubin's rules (Rubin, 1987).

Analysing a single imputed table treats imputed values as observed, which understates uncertainty by
ignoring the between-imputation variance. Degrees of freedom follow Barnard and Rubin (1999) and
never exceed the complete-data degrees of freedom.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import double, named, quoted
from moodatlas.functions.tails import apply_as_udf, f_quantile


def pool_estimates(
    estimates_df: DataFrame, by: Sequence[str] = (), level: float = 0.95
) -> DataFrame:
    """Pool estimates by group, given one row of ``estimate``, ``variance`` and ``df`` per imputation.

    Returns the number of ``imputations``, the pooled ``estimate``, its standard error ``se``, degrees
    of freedom ``df``, confidence bounds ``low`` and ``high``, and ``missing_share``, the fraction of
    variance due to missing data. Rows without a finite estimate are ignored. With fewer than two valid
    rows, or no variance, all statistics except the estimate are null. If the total variance is zero,
    both bounds equal the estimate.
    """
    if not 0.5 <= level < 1:
        raise ValueError(f"The level must be at least 0.5 and below 1, got {level}.")
    group_keys = list(map(quoted, by))
    estimate_expr = finite_or_null("estimate")
    observed_dof = (
        "(complete_df + 1) / (complete_df + 3) * complete_df * (1 - missing_share)"
    )
    inverse_dof = f"try_divide(pow(missing_share, 2), imputations - 1) + try_divide(1, {observed_dof})"
    return (
        estimates_df.groupBy(*group_keys)
        .agg(
            *named(
                imputations=f"count({estimate_expr})",
                pooled=f"avg({estimate_expr})",
                within=f"avg(if({estimate_expr} IS NULL, NULL, {finite_or_null('variance')}))",
                across=f"(1 + try_divide(1, count({estimate_expr}))) * var_samp({estimate_expr})",
                complete_df="double(min(df))",
            )
        )
        .select("*", *named(se="sqrt(within + across)"))
        .select(
            "*",
            *named(missing_share="if(se = 0, 0D, try_divide(across, within + across))"),
        )
        .select("*", *named(df=f"1 / ({inverse_dof})"))
        # A squared Student's t variable is F-distributed with one numerator degree of freedom.
        .withColumn("t_squared", apply_as_udf(f_quantile, double(level), "1D", "df"))
        .select(
            *group_keys,
            "imputations",
            *named(estimate="pooled"),
            "se",
            "df",
            *named(
                low="pooled - se * sqrt(t_squared)",
                high="pooled + se * sqrt(t_squared)",
            ),
            "missing_share",
        )
    )


def pooled_means(
    imputed_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    level: float = 0.95,
) -> DataFrame:
    """Return the row count ``n`` and the mean pooled over ``imputation`` for each group and ``variable``.

    Partial aggregation leaves only a few rows per group and imputation, so large groups do not cause skew.
    """
    value_exprs = [
        f"double({finite_or_null(quoted(name))}) AS {quoted(name)}" for name in columns
    ]
    group_keys = [*map(quoted, by), "imputation"]
    estimates_df = (
        imputed_df.selectExpr(*group_keys, *value_exprs)
        .unpivot(group_keys, list(map(quoted, columns)), "variable", "_value")
        .groupBy(*group_keys, "variable")
        .agg(
            *named(
                n="count(*)",
                estimate="avg(_value)",
                variance="try_divide(var_samp(_value), count(_value))",
                df="greatest(count(_value) - 1, 0)",
            )
        )
    )
    return pool_estimates(estimates_df, [*by, "variable", "n"], level)

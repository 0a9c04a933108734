"""Comparisons of group means. Each function takes one row of moments per group."""

from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.sql import double, named, quoted
from moodatlas.functions.tails import (
    apply_as_udf,
    f_tail,
    studentised_range_quantile,
    studentised_range_tail,
)
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.moments import SUM_OF_SQUARES, weighted_cross_product_sum
from moodatlas.operators.pairs import label_pairs

_BISECTIONS = 80


def f_test(moments_df: DataFrame) -> DataFrame:
    """Run a one-way ANOVA and return the result as a single row.

    ``f_value`` and ``p_value`` are null if there are no degrees of freedom or every group is constant.
    """
    f_value = "(ss_between / df_between) / (ss_within / df_within)"
    return (
        moments_df.agg(
            *named(
                n="coalesce(sum(n), 0)",
                df_between="count(*) - 1",
                df_within="coalesce(sum(n - 1), 0)",
                ss_between=f"abs({weighted_cross_product_sum('n', 'mean', 'mean')})",
                ss_within=f"sum({SUM_OF_SQUARES})",
            )
        )
        .select(
            "*",
            *named(f_value=f"if(df_between > 0 AND ss_within > 0, {f_value}, NULL)"),
        )
        .withColumn(
            "p_value", apply_as_udf(f_tail, "f_value", "df_between", "df_within")
        )
    )


def tukey_test(
    moments_df: DataFrame, label_col: str, confidence_level: float = 0.95
) -> DataFrame:
    """Run Tukey-Kramer comparisons for all pairs of groups; ``diff`` is ``mean_b - mean_a``.

    ``diff_low`` and ``diff_high`` are simultaneous confidence bounds at ``confidence_level``. All
    statistics except ``diff`` are null if every group is constant.
    """
    groups_df, num_groups, dof, mse = _pooled_variance(moments_df)
    pairs_df = label_pairs(groups_df, label_col).select(
        "*",
        *named(
            diff="mean_b - mean_a",
            std_error=f"sqrt({double(mse)} / 2 * (1 / n_a + 1 / n_b))",
        ),
    )
    q_expr = "abs(diff) / std_error"
    shape_params = (double(num_groups), double(dof))
    return pairs_df.select(
        "*",
        apply_as_udf(studentised_range_tail, q_expr, *shape_params).alias("p_adj"),
        apply_as_udf(
            studentised_range_quantile, double(confidence_level), *shape_params
        ).alias("critical"),
    ).select(
        quoted(f"{label_col}_a"),
        quoted(f"{label_col}_b"),
        "diff",
        "std_error",
        *named(q=q_expr),
        "p_adj",
        *named(
            diff_low="diff - critical * std_error",
            diff_high="diff + critical * std_error",
        ),
    )


def partially_pooled_means(moments_df: DataFrame, label_col: str) -> DataFrame:
    """Shrink each group mean toward the grand mean, with stronger shrinkage for smaller groups.

    Uses the one-way random-effects model. ``pooled_mean``, ``grand_mean`` and the between-group
    variance ``tau2`` are null if there is only one group or every group is constant.
    """
    groups_df, _, _, mse = _pooled_variance(moments_df)
    sampling_variance = f"{double(mse)} / n"
    return with_scalar_columns(
        groups_df, _estimate_between_variance(groups_df, sampling_variance)
    ).select(
        label_col,
        "n",
        "mean",
        *named(
            pooled_mean=f"grand_mean + tau2 / (tau2 + {sampling_variance}) * (mean - grand_mean)"
        ),
        "grand_mean",
        "tau2",
    )


def _estimate_between_variance(
    groups_df: DataFrame, sampling_variance: str
) -> DataFrame:
    """Compute the Paule-Mandel estimate ``tau2`` by bisection, and the corresponding ``grand_mean``.

    Groups of equal size have equal weight and are aggregated together. N rows allow fewer than
    sqrt(2 N) distinct sizes, so the array used in the bisection stays small regardless of the group count.
    """

    def build_weighted_sum(term: str, tau2: str) -> str:
        return f"aggregate(sizes, 0D, (total, s) -> total + s.groups * {term} / ({tau2} + s.noise))"

    def build_grand_mean(tau2: str) -> str:
        return f"try_divide({build_weighted_sum('s.level', tau2)}, {build_weighted_sum('1', tau2)})"

    midpoint = "(lower + ceiling * pow(2, -halving))"
    q_statistic = f"""transform(array({build_grand_mean(midpoint)}),
        centre -> {build_weighted_sum("(s.scatter + pow(s.level - centre, 2))", midpoint)})[0]"""
    tau2 = f"""aggregate(sequence(1, {_BISECTIONS}), 0D,
        (lower, halving) -> if({q_statistic} > k - 1, {midpoint}, lower))"""
    return (
        groups_df.groupBy("n")
        .agg(
            *named(
                groups="count(*)",
                level="avg(mean)",
                scatter="var_pop(mean)",
                low="min(mean)",
                high="max(mean)",
            )
        )
        .agg(
            *named(
                k="sum(groups)",
                sizes=f"collect_list(struct(groups, level, scatter, {sampling_variance} AS noise))",
                ceiling=f"if(sum(groups) > 1 AND max({sampling_variance}) > 0, pow(max(high) - min(low), 2), NULL)",
            )
        )
        .select("sizes", *named(tau2=f"if(ceiling IS NULL, NULL, {tau2})"))
        .select(*named(grand_mean=build_grand_mean("tau2")), "tau2")
    )


def _pooled_variance(
    moments_df: DataFrame,
) -> tuple[DataFrame, int, int | None, float | None]:
    """Return the checkpointed groups, the group count, and the within-group degrees of freedom and variance."""
    groups_df, metrics = checkpoint_with_metrics(
        moments_df,
        k="count(*)",
        df="nullif(sum(n - 1), 0)",
        mse=f"nullif(try_divide(sum({SUM_OF_SQUARES}), sum(n - 1)), 0)",
    )
    return groups_df, metrics["k"], metrics["df"], metrics["mse"]

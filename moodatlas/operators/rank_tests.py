"""The Kruskal-Wallis test for differences between groups, with post hoc pairwise comparisons."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.sql import double, named, quoted
from moodatlas.functions.tails import apply_as_udf, chi_squared_tail
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.ordering import (
    compute_distribution,
    select_observations,
    with_range_id,
)
from moodatlas.operators.pairs import label_pairs
from moodatlas.operators.quantiles import quantile_sketch_expr

_SKETCH_BOUNDARIES = 2_000


def mean_ranks(
    df: DataFrame,
    value_col: str,
    label_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank values across all labels, averaging ties, and aggregate the ranks by label.

    Returns ``n``, ``mean_rank``, its offset ``shift`` from the overall mean rank, and ``squares``, the
    sum of squared deviations of the label's ranks from the overall mean rank. ``total`` is the value
    count across all labels. Each ``by`` group is ranked independently.
    """
    ranked_df = compute_distribution(
        df, value_col, by, labels=[label_col], weight=weight
    ).ranked()
    return (
        ranked_df.select("*", *named(total="n", centred="below + (ties - n) / 2"))
        .groupBy(*by, label_col, "total")
        .agg(
            *named(
                n="sum(weight)",
                shift="sum(weight * centred) / sum(weight)",
                squares="sum(weight * centred * centred)",
            )
        )
        .select("*", *named(mean_rank="shift + (total + 1) / 2"))
    )


def approx_mean_ranks(df: DataFrame, value_col: str, label_col: str) -> DataFrame:
    """Approximate :func:`mean_ranks` to within 0.1% of the row count.

    Values are bucketed by approximate quantiles and treated as ties within a bucket, so only a few
    thousand buckets per label are shuffled. Each boundary gets its own bucket, so frequent values
    keep their exact rank.
    """
    values_df = select_observations(df, value_col, [label_col])
    probabilities = np.linspace(0, 1, _SKETCH_BOUNDARIES + 1).tolist()
    boundaries = np.unique(
        values_df.agg(
            *named(cuts=quantile_sketch_expr(probabilities, 2 * _SKETCH_BOUNDARIES))
        )
        .first()
        .cuts
        or []
    )
    bucketed_df = with_range_id(
        values_df,
        "value",
        np.concatenate([boundaries, np.nextafter(boundaries, np.inf)]),
        "cell",
    )
    return mean_ranks(bucketed_df, "cell", label_col)


def kruskal_wallis_test(ranks_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``groups``, ``statistic``, ``df`` and ``p_value`` from :func:`mean_ranks` output.

    The statistic and p-value are null with fewer than two labels or when all values are equal.
    The statistic is derived from the ratio of between-label to total rank variation. This equals the
    tie-corrected textbook formula, but avoids cubic terms and stays accurate for billions of rows.
    """
    statistic_expr = "(sum(n) - 1) * sum(n * shift * shift) / sum(squares)"
    return (
        ranks_df.groupBy(*by)
        .agg(
            *named(
                n="coalesce(sum(n), 0)",
                groups="int(count(*))",
                statistic=f"if(count(*) > 1 AND sum(squares) > 0, {statistic_expr}, NULL)",
                df="int(count(*) - 1)",
            )
        )
        .withColumn("p_value", apply_as_udf(chi_squared_tail, "statistic", "df"))
    )


def pairwise_rank_test(
    ranks_df: DataFrame, label_col: str, alpha: float = 0.05
) -> DataFrame:
    """Compare all label pairs from :func:`mean_ranks` at family-wise significance level ``alpha``.

    ``differs`` is true if the absolute difference in mean ranks, ``obs_dif``, exceeds ``critical_dif``
    (Siegel and Castellan; no tie correction).
    """
    ranks_df, metrics = checkpoint_with_metrics(ranks_df, labels="count(*)")
    return label_pairs(ranks_df, label_col).select(
        quoted(f"{label_col}_a"),
        quoted(f"{label_col}_b"),
        "mean_rank_a",
        "mean_rank_b",
        *_significance_columns(metrics["labels"], alpha),
    )


def rank_test_against(
    ranks_df: DataFrame, label_col: str, reference_label: Column, alpha: float = 0.05
) -> DataFrame:
    """Return the :func:`pairwise_rank_test` rows for one label without generating the other pairs.

    Columns for ``reference_label`` have the suffix ``_a``. The result is empty if it has no values.
    """
    ranks_df, metrics = checkpoint_with_metrics(ranks_df, labels="count(*)")
    reference_df = ranks_df.where(col(quoted(label_col)) == reference_label).toDF(
        *(f"{name}_a" for name in ranks_df.columns)
    )
    pairs_df = with_scalar_columns(
        ranks_df.toDF(*(f"{name}_b" for name in ranks_df.columns)), reference_df
    )
    labels_differ = f"{quoted(f'{label_col}_a')} != {quoted(f'{label_col}_b')}"
    return pairs_df.where(labels_differ).select(
        "*", *_significance_columns(metrics["labels"], alpha)
    )


def _significance_columns(num_labels: int, alpha: float) -> list[Column]:
    z = -NormalDist().inv_cdf(alpha / max(num_labels * (num_labels - 1), 2))
    observed_diff = "abs(shift_a - shift_b)"
    critical_diff = (
        f"{double(z)} * sqrt(total_a / 12 * (total_a + 1) * (1 / n_a + 1 / n_b))"
    )
    return named(
        obs_dif=observed_diff,
        critical_dif=critical_diff,
        differs=f"{observed_diff} > {critical_diff}",
    )

"""Data quality checks to run on a table of ``state`` and ``score`` before analysis."""

from pyspark.sql import DataFrame

from moodatlas.functions.numeric import finite_or_null, is_finite
from moodatlas.functions.sql import named, quoted
from moodatlas.operators.joins import with_scalar_columns
from moodatlas.operators.ordering import compute_distribution
from moodatlas.operators.quantiles import describe
from moodatlas.operators.regions import with_state_codes


def profile_scores(scores_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with row, state and missing-value counts and the scores' exact six-number summary."""
    weight_expr = quoted(weight) if weight else "1L"
    counts_df = (
        scores_df.groupBy("state")
        .agg(
            *named(
                n=f"sum({weight_expr})",
                missing=f"sum(if({finite_or_null('score')} IS NULL, {weight_expr}, 0))",
            )
        )
        .agg(
            *named(
                n_rows="coalesce(sum(n), 0)",
                n_states="count(state)",
                null_states="coalesce(sum(if(state IS NULL, n, 0)), 0)",
                n_missing="coalesce(sum(missing), 0)",
            )
        )
    )
    summary_df = describe(
        compute_distribution(scores_df, "score", weight=weight)
    ).select(
        *named(min_score="min_value"),
        "q1",
        "median",
        "mean",
        "q3",
        *named(max_score="max_value"),
    )
    return with_scalar_columns(counts_df, summary_df)


def count_missing_by_state(scores_df: DataFrame) -> DataFrame:
    """Count null and non-finite scores for each state that has any, including the null state."""
    return (
        scores_df.groupBy("state")
        .agg(
            *named(
                n="count(*)",
                n_null="count_if(score IS NULL)",
                n_not_finite=f"count_if(NOT {is_finite('score')})",
            )
        )
        .where("n_null + n_not_finite > 0")
        .select("*", *named(missing_share="(n_null + n_not_finite) / n"))
    )


def check_state_labels(scores_df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Classify each uppercase label as ``known``, ``unknown`` or ``absent``, with row and spelling counts."""
    labels_df = (
        scores_df.where("state IS NOT NULL")
        .groupBy("state")
        .count()
        .groupBy(*named(state="upper(state)"))
        .agg(*named(n="sum(count)", spellings="count(*)"))
    )
    status_expr = "CASE WHEN code IS NULL THEN 'unknown' WHEN n IS NULL THEN 'absent' ELSE 'known' END"
    return with_state_codes(labels_df, codes_df, "full").select(
        "state",
        "code",
        *named(
            status=status_expr, n="coalesce(n, 0)", spellings="coalesce(spellings, 0)"
        ),
    )

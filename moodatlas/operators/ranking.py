"""Rankings, label indices and colour classes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from moodatlas.functions.numeric import round_for_ranking
from moodatlas.functions.sql import named, quoted
from moodatlas.operators.joins import join_group_summary
from moodatlas.operators.ordering import (
    compute_distribution,
    filter_valid_rows,
    with_positions,
)

COLOUR_CLASSES = 9


def order_by_mean(
    mean_col: str, *label_cols: str, highest_first: bool = True
) -> list[str]:
    """Return sort expressions for ``with_positions`` that order regions by ``mean_col``.

    Means are compared to nine decimal places, nulls sort last, and ties are broken by ascending label.
    """
    sign = "-" if highest_first else ""
    return [
        f"{quoted(mean_col)} IS NULL",
        sign + round_for_ranking(quoted(mean_col)),
        *map(quoted, label_cols),
    ]


def with_label_index(df: DataFrame, label_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the label's 1-based index in code point order, or null for a null label."""
    counts_df = (
        df.where(f"{quoted(label_col)} IS NOT NULL")
        .groupBy(label_col)
        .agg(*named(_size="count(*)"))
    )
    index_df = with_positions(counts_df, **{output_col: [quoted(label_col)]})
    return join_group_summary(df, index_df, [label_col], "left", size="_size").select(
        *df.columns, output_col
    )


def with_midranks(df: DataFrame, value_col: str) -> DataFrame:
    """Return the valid rows with ``ties`` and ``midrank``, the global rank with ties averaged."""
    ranked_df = _with_rank_stats(
        filter_valid_rows(df, value_col), quoted(value_col), "inner"
    )
    return ranked_df.select(
        *df.columns, *named(ties="_ties", midrank="_below + (_ties + 1) / 2")
    )


def with_colour_classes(
    df: DataFrame, value_expr: str, num_classes: int = COLOUR_CLASSES
) -> DataFrame:
    """Add ``map_class``, a roughly equal-frequency bucket numbered from 1 to ``num_classes``.

    Rows with equal values of ``value_expr`` share a class, which ``ntile`` does not guarantee. Rows
    without a finite value get a null class.
    """
    if num_classes < 1:
        raise ValueError(f"A map needs at least one colour class, got {num_classes}.")
    return _with_rank_stats(df, value_expr, "left").select(
        *df.columns, *named(map_class=f"int(1 + {num_classes} * _below div _total)")
    )


def _with_rank_stats(df: DataFrame, value_expr: str, how: str) -> DataFrame:
    keyed_df = df.withColumn("_key", expr(f"double({value_expr})"))
    rank_stats_df = (
        compute_distribution(keyed_df, "_key")
        .ranked()
        .select(*named(_key="value", _below="below", _ties="ties", _total="n"))
    )
    return join_group_summary(keyed_df, rank_stats_df, ["_key"], how, size="_ties")

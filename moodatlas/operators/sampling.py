"""Exact-size simple random sampling, independent of row order and partitioning.

Each row gets a seeded random value in (0, 1), and the rows with the lowest values are selected. A
threshold derived from the row count filters out nearly all rows before any shuffle or sort
(Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodatlas.functions.numeric import uniform
from moodatlas.functions.sql import double, join_column_names, named, over, quoted
from moodatlas.operators.joins import join_group_summary
from moodatlas.session import get_compute_partitions

_COPIES_PER_ROW = 4_096


def sample_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    sample_size: int,
    seed: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or return all rows if there are fewer.

    ``key_cols`` must uniquely identify a row. Pass ``row_count`` to avoid a count action.
    """
    threshold = _oversample_size(sample_size) / max(
        df.count() if row_count is None else row_count, 1
    )
    return (
        df.select("*", *named(_ticket=uniform(seed, join_column_names(key_cols))))
        .where(f"_ticket <= {double(threshold)}")
        .orderBy("_ticket", *key_cols)
        .limit(sample_size)
        .drop("_ticket")
    )


def sample_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    by: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ``sample_size`` rows per group, keeping all rows of smaller groups."""
    counts_df = df.groupBy(*by).agg(*named(_size="count(*)"))
    return (
        join_group_summary(df, counts_df, by, size="_size")
        .select("*", *named(_ticket=uniform(seed, join_column_names(key_cols))))
        .where(f"_ticket * _size <= {double(_oversample_size(sample_size))}")
        .select(
            "*",
            *named(
                _place=f"row_number() {over(by, join_column_names(['_ticket', *key_cols]))}"
            ),
        )
        .where(f"_place <= {sample_size}")
        .select(*df.columns)
    )


def explode_counts(counts_df: DataFrame, weight_col: str) -> DataFrame:
    """Explode pre-aggregated counts into individual rows, numbered by ``copy``.

    This gives duplicate rows an identifier that does not depend on row order. Large counts are first
    split into a bounded number of ranges and repartitioned, then each range is exploded in chunks.
    """
    count_expr = quoted(weight_col)
    num_partitions = get_compute_partitions(counts_df.sparkSession)
    range_size = (
        f"greatest({_COPIES_PER_ROW}, ceil({count_expr} / {4 * num_partitions}))"
    )
    return (
        counts_df.select(
            "*", *named(_first=f"explode(sequence(1L, {count_expr}, {range_size}))")
        )
        .repartition(num_partitions, *counts_df.columns, "_first")
        .select("*", *named(_last=f"least({count_expr}, _first + {range_size} - 1)"))
        .select(
            "*", *named(_run=f"explode(sequence(_first, _last, {_COPIES_PER_ROW}))")
        )
        .select(
            "*",
            *named(
                copy=f"explode(sequence(_run, least(_last, _run + {_COPIES_PER_ROW - 1})))"
            ),
        )
        .drop("_first", "_last", "_run", weight_col)
    )


def _oversample_size(sample_size: int) -> float:
    """Return an oversampled size that yields too few rows with probability under 1e-30 (Chernoff bound)."""
    if sample_size < 0:
        raise ValueError(f"A sample size cannot be negative, got {sample_size}.")
    neg_log_failure_prob = 30 * math.log(10)
    return (
        sample_size
        + neg_log_failure_prob
        + math.sqrt(neg_log_failure_prob * (neg_log_failure_prob + 2 * sample_size))
    )

"""Exact ranking within groups of any size.

A window over a whole group runs in one task. To avoid that, large groups are range-partitioned,
each range is sorted independently, and the totals of the preceding ranges are added as an offset.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.numeric import is_finite
from moodatlas.functions.sql import join_column_names, named, over, quoted
from moodatlas.operators.joins import join_group_summary
from moodatlas.session import rows_per_task, get_shuffle_partitions

_SAMPLES_PER_RANGE = 100
_MAX_ROWS_PER_RANGE = 2_000_000
_MAX_RANGES = 20_000


@dataclass(frozen=True)
class Distribution:
    """The exact distribution of a column in each group, computed in one pass over the rows.

    ``counts`` is checkpointed and has ``size`` rows: one per group, label and distinct ``value``, with
    its ``weight``. It is the input to quantiles, intervals, densities, rank tests and the bootstrap.
    """

    by: tuple[str, ...]
    labels: tuple[str, ...]
    counts: DataFrame
    size: int

    def ranked(self, range_filter: str | None = None) -> DataFrame:
        """Return ``counts`` with per-group counts of lower (``below``), equal (``ties``) and all (``n``) values.

        ``range_filter`` is a predicate on ``n`` and on the zero-based positions ``first`` to ``last`` of a
        range of values. Ranges that fail it may be pruned, and are then neither shuffled nor sorted.
        """
        if not self.large_groups:
            group_window = over(
                self.by,
                "value ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
            )
            return self.gathered().select(
                "*", *self._standing(self.by), *named(n=f"sum(weight) {group_window}")
            )

        is_large = f"{self._group_hash} IN ({', '.join(map(str, self.large_groups))})"
        bucketed = with_range_id(
            self.counts,
            "value",
            compute_range_boundaries(self._sample["value"]),
            "_range",
        )
        bucketed = bucketed.withColumn("_range", expr(f"if({is_large}, _range, 0)"))
        keys = [*self.by, "_range"]
        offsets = _compute_offsets(bucketed, self.by, ["_range"], "sum(weight)")
        return (
            join_group_summary(
                bucketed, offsets.where(range_filter or "true"), keys, size="_size"
            )
            .select("*", *self._standing(keys))
            .select(*self.counts.columns, *named(below="first + below"), "ties", "n")
        )

    def gathered(self) -> DataFrame:
        """Return ``counts``, repartitioned by the group keys if every group fits in one partition."""
        if self.large_groups or not self.by:
            return self.counts
        spark = self.counts.sparkSession
        num_partitions = min(
            1 + 8 * self.size // rows_per_task(spark), get_shuffle_partitions(spark)
        )
        return self.counts.repartition(num_partitions, *self.by)

    @cached_property
    def large_groups(self) -> list[int]:
        """The hashes of the skewed groups. Each exceeds one task's share of rows, so the list is short."""
        spark = self.counts.sparkSession
        if self.size <= rows_per_task(spark):
            return []
        groups, sizes = np.unique(self._sample["group"], return_counts=True)
        skew_threshold = max(
            rows_per_task(spark) / self.size, 0.25 / get_shuffle_partitions(spark)
        )
        return groups[sizes > skew_threshold * sizes.sum()].tolist()

    @cached_property
    def _sample(self) -> pa.Table:
        fraction = range_sample_fraction(self.counts.sparkSession, self.size)
        return (
            self.counts.sample(fraction, seed=0)
            .select("value", *named(group=self._group_hash))
            .toArrow()
        )

    @property
    def _group_hash(self) -> str:
        return f"xxhash64({join_column_names(self.by) or 0})"

    def _standing(self, partition_keys: Sequence[str]) -> list[Column]:
        """Return ``below`` and ``ties`` per window partition. Values repeat only if there are labels."""
        peer_window = over(
            partition_keys, "value RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
        )
        ties = f"sum(weight) {peer_window}" if self.labels else "weight"
        return named(
            below=f"sum(weight) {over(partition_keys, 'value')} - {ties}", ties=ties
        )


def filter_valid_rows(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows with a finite value and no null group key."""
    conditions = [
        is_finite(quoted(value)),
        *(f"{quoted(key)} IS NOT NULL" for key in by),
    ]
    return df.where(" AND ".join(conditions))


def select_observations(
    df: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Select ``by``, a double ``value`` (-0.0 becomes 0) and an integer ``weight`` from the valid rows."""
    return filter_valid_rows(df, value, by).select(
        *by,
        *named(
            value=f"{quoted(value)} + 0D", weight=quoted(weight) if weight else "1L"
        ),
    )


def compute_distribution(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    *,
    labels: Sequence[str] = (),
    weight: str | None = None,
) -> Distribution:
    """Count and rank the values of each group.

    Ties are aggregated before the shuffle. Rows with different ``labels`` are ranked together but
    counted separately. ``weight`` names a column of frequency weights.
    """
    keys = [*by, *labels]
    counts, metrics = checkpoint_with_metrics(
        select_observations(df, value, keys, weight)
        .groupBy(*keys, "value")
        .agg(*named(weight="sum(weight)")),
        rows="count(*)",
    )
    return Distribution(tuple(by), tuple(labels), counts, metrics["rows"])


def range_sample_fraction(
    spark: SparkSession, num_rows: int, least_ranges: int = 0
) -> float:
    """Return the sampling fraction for :func:`compute_range_boundaries`, capped at two million rows.

    The sample is only used for load balancing and does not affect results.
    """
    target_ranges = max(
        4 * get_shuffle_partitions(spark), num_rows / _MAX_ROWS_PER_RANGE
    )
    num_ranges = min(target_ranges, 4 * num_rows / rows_per_task(spark), _MAX_RANGES)
    return min(
        1.0,
        _SAMPLES_PER_RANGE * max(num_ranges, min(least_ranges, _MAX_RANGES)) / num_rows,
    )


def compute_range_boundaries(sample: np.ndarray) -> np.ndarray:
    """Return ascending boundaries that split the sampled table into ranges of similar size."""
    return np.sort(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def with_range_id(
    df: DataFrame, value: str, boundaries: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of distinct ``boundaries`` at or below the finite ``value``."""
    if not len(boundaries):
        return df.withColumn(output_col, lit(0))
    splits = [-np.inf, *np.unique(boundaries + 0.0).tolist(), np.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=value, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, col(output_col).cast("int"))


def with_positions(summary: DataFrame, **orders: Sequence[str]) -> DataFrame:
    """Add a one-based row number column to a per-group summary for each named sort order.

    A sort order is a list of SQL expressions, each ascending, that together uniquely identify a row.
    A summary whose row count fits in one task is treated as a single range.
    """
    df, metrics = checkpoint_with_metrics(
        summary.withColumn("_range", lit(0)), rows="count(*)"
    )
    row_numbers = {
        name: f"row_number() {over(['_range'], ', '.join(order))}"
        for name, order in orders.items()
    }
    if metrics["rows"] <= rows_per_task(summary.sparkSession):
        return df.select("*", *named(**row_numbers)).drop("_range")
    for name, order in orders.items():
        partitioned = df.repartitionByRange(*map(expr, order))
        df = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
        offsets = _compute_offsets(df, [], ["_range"], "count(*)").select(
            "_range", *named(_first="first")
        )
        position_cols = named(**{name: f"int(_first + {row_numbers[name]})"})
        df = df.join(offsets, "_range").select("*", *position_cols).drop("_first")
    return df.drop("_range")


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, consecutive from 1 within each group. ``by`` and ``order`` must form a unique key.

    The rows are range-partitioned by sampling, sorted and checkpointed, so a large group is balanced
    across tasks regardless of how the ``order`` values are distributed.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    with_ids = checkpoint(
        sorted_df.select(
            "*",
            *named(_range="spark_partition_id()", _id="monotonically_increasing_id()"),
        )
    )
    keys = [*by, "_range"]
    offsets = (
        with_ids.groupBy(*keys)
        .agg(*named(_size="count(*)", _least="min(_id)"))
        .select(
            *keys,
            "_size",
            *named(_shift=f"sum(_size) {over(by, '_range')} - _size - _least + 1"),
        )
    )
    return join_group_summary(with_ids, offsets, keys, size="_size").select(
        *df.columns, *named(position="_id + _shift")
    )


def _compute_offsets(
    df: DataFrame, by: Sequence[str], range_keys: Sequence[str], size_expr: str
) -> DataFrame:
    """Compute each range's zero-based ``first`` and ``last`` positions in its group, and the group size ``n``."""
    running_total = f"sum(_size) {over(by, join_column_names(range_keys))}"
    group_total = f"sum(_size) {over(by)}"
    return (
        df.groupBy(*by, *range_keys)
        .agg(*named(_size=size_expr))
        .select(
            "*",
            *named(
                first=f"{running_total} - _size",
                last=f"{running_total} - 1",
                n=group_total,
            ),
        )
    )

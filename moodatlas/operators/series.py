"""Ordered series of any length, packed into arrays of bounded size.

Series are packed once. Downstream steps shuffle and store a few array rows instead of many scalar
rows, and derive a value's position from the sizes of the preceding blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from moodatlas.checkpoints import checkpoint, checkpoint_with_metrics
from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import join_column_names, named, over, quoted
from moodatlas.operators.ordering import Distribution, filter_valid_rows
from moodatlas.session import get_compute_partitions, rows_per_task

_BLOCK_BITS = 16
_BLOCK_SIZE = 1 << _BLOCK_BITS
# Blocks with fewer values than this count as undersized when checking for fragmentation.
_CRUMB = 256
# Number of Arrow batches packed together; at the default batch size they nearly fill a block.
_BATCHES_AT_ONCE = 6
# Number of hash buckets used to route series, which caps the row count of the broadcast table.
_SLOTS = 1 << 18
_MOMENTS = "n bigint, mean double, sd double, min_value double, max_value double"


@dataclass(frozen=True)
class Series:
    """Series keyed by ``by``, with a total of ``size`` values in ``n_blocks`` checkpointed ``blocks``.

    Each row is a contiguous segment of one series: its ``values``, their ``iter`` (draws only), their
    moments, and a unique ``_block`` ID. The SQL expressions in ``order`` sort the blocks of a series.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    blocks: DataFrame
    size: int
    n_blocks: int
    stored_places: DataFrame | None = None

    def where(self, condition: str) -> "Series":
        """Filter series by a condition on their keys. ``size`` and ``n_blocks`` become upper bounds."""
        return replace(self, blocks=self.blocks.where(condition), stored_places=None)

    def end_to_end(self, by: Sequence[str]) -> "Series":
        """Concatenate series that share the ``by`` keys, ordered by their other keys, without a shuffle."""
        other_keys = [quoted(name) for name in self.by if name not in by]
        return replace(
            self, by=tuple(by), order=(*other_keys, *self.order), stored_places=None
        )

    def placed_once(self) -> "Series":
        """Return a copy with :meth:`placed` checkpointed, for reuse by several downstream tables."""
        return replace(self, stored_places=checkpoint(self.placed()))

    def placed(self) -> DataFrame:
        """Return each block's arrays, ``own`` moments and zero-based ``start`` offset.

        Rows also carry the series-level ``n, mean, first, last``. A block known to hold an entire
        series is flagged ``whole`` and needs no shuffle to compute them.
        """
        if self.stored_places is not None:
            return self.stored_places
        multi_block, single_block = _split_blocks(self.blocks, self.by, "count(*) > 1")
        unshuffled = _nest_block_moments(single_block).select(
            "*",
            *named(
                start="0L",
                n="own.n",
                mean=clamp(
                    "own.n * own.mean / own.n", "own.min_value", "own.max_value"
                ),
                first="values[0]",
                last="element_at(values, -1)",
                whole="true",
            ),
        )
        joined = _nest_block_moments(multi_block).join(
            self._places(multi_block).hint("shuffle_hash"), "_block"
        )
        return unshuffled.unionByName(joined.withColumn("whole", lit(False)))

    def _places(self, blocks: DataFrame) -> DataFrame:
        sort_keys = {f"_key{i}": expr for i, expr in enumerate(self.order)}
        order = ", ".join(sort_keys)
        full_window = over(
            self.by, f"{order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        mean = f"sum(n * mean) {full_window} / sum(n) {full_window}"
        return blocks.select(
            "*", *named(**sort_keys, head="values[0]", tail="element_at(values, -1)")
        ).select(
            "_block",
            *named(
                start=f"sum(n) {over(self.by, order)} - n",
                n=f"sum(n) {full_window}",
                mean=clamp(
                    mean,
                    f"min(min_value) {full_window}",
                    f"max(max_value) {full_window}",
                ),
                first=f"first(head) {full_window}",
                last=f"last(tail) {full_window}",
            ),
        )


@dataclass(frozen=True)
class SortedValues(Distribution):
    """A distribution of values with few ties, sorted once so that ranks can be read from offsets."""

    placed: DataFrame
    large_groups = ()

    def where(self, condition: str) -> "SortedValues":
        """Filter groups by a condition on their keys."""
        return replace(
            self,
            counts=self.counts.where(condition),
            placed=self.placed.where(condition),
        )

    def ranked(self, wanted: str | None = None) -> DataFrame:
        blocks = self.placed.select(
            *self.by, "values", "n", *named(first="start", last="start + own.n - 1")
        )
        return (
            blocks.where(wanted or "true")
            .select(*self.by, "first", "n", posexplode("values"))
            .select(
                *self.by,
                *named(value="col", weight="1L", below="first + pos", ties="1L"),
                "n",
            )
        )

    def gathered(self) -> DataFrame:
        return self.counts


def pack_series(draws: DataFrame, by: Sequence[str]) -> Series:
    """Pack the finite draws of each series in a single scan. ``by`` and ``iter`` identify a draw.

    Draws are partitioned by series and the high bits of ``iter``. If sparse iteration numbers fragment
    a long series into undersized blocks, the checkpointed blocks are range-partitioned and repacked.
    """
    rows = filter_valid_rows(draws, "value", by).select(
        *by,
        "iter",
        *named(value="double(value)", _part=f"shiftright(iter, {_BLOCK_BITS})"),
    )
    sort_key = f"shiftleft(xxhash64({join_column_names(by)}, _part), {_BLOCK_BITS}) | (iter & {_BLOCK_SIZE - 1})"
    series = _pack_blocks(
        rows.repartition(*by, "_part").sortWithinPartitions(F.expr(sort_key)),
        by,
        "iter",
        within=["_part"],
    )
    max_blocks = rows_per_task(draws.sparkSession)
    small_block_counts = series.blocks.where(f"n < {_CRUMB}").groupBy(*by).count()
    if (
        series.n_blocks <= max_blocks
        or small_block_counts.where(f"count > {max_blocks}").isEmpty()
    ):
        return series
    unpacked = series.blocks.select(
        *by, F.expr("inline(arrays_zip(iter, values)) AS (iter, value)")
    )
    partitioned = unpacked.repartitionByRange(
        get_compute_partitions(draws.sparkSession), *by, "iter"
    )
    return _pack_blocks(partitioned.sortWithinPartitions(*by, "iter"), by, "iter")


def sort_group_values(series: Series, by: Sequence[str]) -> SortedValues:
    """Return the sorted values of each group, where a group pools one or more series.

    Single-block groups are sorted without a shuffle. Groups small enough to fit in one block are
    merged and then sorted. Larger groups are range-partitioned.
    """
    spark = series.blocks.sparkSession
    multi_block, single_block = _split_blocks(series.blocks, by, "count(*) > 1")
    large_groups, small_groups = _split_blocks(
        multi_block, by, f"sum(n) > {min(rows_per_task(spark), _BLOCK_SIZE)}"
    )
    merged = (
        small_groups.repartition(get_compute_partitions(spark), *by)
        .groupBy(*by)
        .agg(*named(n="sum(n)", values="flatten(collect_list(values))"))
    )
    sort_expr = "sort_array(transform(values, value -> value + 0D))"
    array_sorted = (
        single_block.select(*merged.columns)
        .unionByName(merged)
        .select(*by, "n", *named(values=sort_expr, start="0L", own="struct(n)"))
    )
    range_sorted = (
        _sort_by_ranges(large_groups, by)
        .placed()
        .select(*by, "n", "values", "start", *named(own="struct(own.n)"))
    )
    sorted_blocks, metrics = checkpoint_with_metrics(
        array_sorted.unionByName(range_sorted), size="coalesce(sum(own.n), 0)"
    )
    counts = sorted_blocks.select(*by, *named(value="explode(values)", weight="1L"))
    return SortedValues(tuple(by), (), counts, metrics["size"], sorted_blocks)


def _sort_by_ranges(blocks: DataFrame, by: Sequence[str]) -> Series:
    """Sort each group, whatever its size, into one ascending series using range partitioning."""
    values = blocks.select(*by, "_block", explode("values")).select(
        *by, "_block", *named(value="col + 0D")
    )
    # Salt the partition key with the block ID, so that even a heavily skewed value is split across partitions.
    partitioned = values.repartitionByRange(
        get_compute_partitions(values.sparkSession), *by, "value", "_block"
    )
    sort_key = f"4 * pmod(xxhash64({join_column_names(by)}), {1 << 20}) + atan(value)"
    return _pack_blocks(
        partitioned.drop("_block").sortWithinPartitions(F.expr(sort_key), "value"),
        by,
        "value",
    )


def _split_blocks(
    blocks: DataFrame, by: Sequence[str], condition: str
) -> tuple[DataFrame, DataFrame]:
    """Return the blocks of groups that match an aggregate ``condition``, and the rest. Neither is shuffled.

    A group that shares a hash bucket with a matching group is also treated as matching, so the first
    DataFrame may contain false positives and must be processed in a way that is correct for any group.
    """
    bucket = named(_slot=f"pmod(xxhash64({join_column_names(by) or 0}), {_SLOTS})")
    matched_buckets = broadcast(
        blocks.groupBy(*by)
        .agg(*named(_meets=condition))
        .where("_meets")
        .select(*bucket)
        .distinct()
    )
    bucketed = blocks.select("*", *bucket)
    matched, unmatched = (
        bucketed.join(matched_buckets, "_slot", how).drop("_slot")
        for how in ("left_semi", "left_anti")
    )
    return matched, unmatched


def _nest_block_moments(blocks: DataFrame) -> DataFrame:
    moment_columns = StructType.fromDDL(_MOMENTS).names
    return blocks.withColumn("own", struct(*moment_columns)).drop(*moment_columns)


def _pack_blocks(
    rows: DataFrame, by: Sequence[str], order: str, within: Sequence[str] = ()
) -> Series:
    """Pack partitions, in which each series is sorted ascending, into blocks with one ``within`` value each.

    Spark sorts far faster on one number than on several columns, so callers combine a hash of the series
    and the order into one sort key. Series whose hashes collide interleave, which only shortens their blocks.
    """
    array_names = {order: order, "value": "values"}
    array_fields = [
        StructField(array_names[name], ArrayType(rows.schema[name].dataType))
        for name in array_names
    ]
    schema = StructType(
        [
            *(rows.schema[name] for name in by),
            *array_fields,
            *StructType.fromDDL(_MOMENTS),
        ]
    )

    def pack_batch(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        offsets = np.append(starts, len(batch)).astype(np.int32)
        columns = [batch[name].take(starts) for name in by]
        columns += [
            pa.ListArray.from_arrays(offsets, batch[name]) for name in array_names
        ]
        return pa.record_batch(
            [*columns, *_compute_block_moments(batch["value"].to_numpy(), starts)],
            names=schema.names,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Carry the last block over to the next batches, so that a series which fits in one block is not split.
        pending = []
        for chunk in batched(batches, _BATCHES_AT_ONCE):
            batch = pa.concat_batches([*pending, *chunk])
            starts = _find_block_starts(batch, [*by, *within])
            if len(starts) > 1:
                yield pack_batch(batch[: starts[-1]], starts[:-1])
            pending = [batch[starts[-1] :]]
        for batch in pending:
            yield pack_batch(batch, np.array([0]))

    packed = rows.mapInArrow(pack_partition, schema)
    blocks, metrics = checkpoint_with_metrics(
        packed.withColumn("_block", monotonically_increasing_id()),
        size="coalesce(sum(n), 0)",
        blocks="count(*)",
    )
    return Series(
        tuple(by),
        (f"{array_names[order]}[0]", "_block"),
        blocks,
        metrics["size"],
        metrics["blocks"],
    )


def _find_block_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices at which the ``keys`` change or the previous block is full."""
    row_indices = np.arange(len(batch))
    key_changed = row_indices == 0
    for name in keys:
        key_changed[1:] |= (
            pc.not_equal(batch[name][1:], batch[name][:-1])
            .fill_null(True)
            .to_numpy(False)
        )
    return np.flatnonzero(
        (row_indices - np.maximum.accumulate(row_indices * key_changed)) % _BLOCK_SIZE
        == 0
    )


def _compute_block_moments(values: np.ndarray, starts: np.ndarray) -> list:
    """Compute the moments of the blocks that begin at ``starts``; results are exact for constant blocks."""
    n = np.diff(starts, append=len(values))
    low = np.minimum.reduceat(values, starts)
    high = np.maximum.reduceat(values, starts)
    mean = (np.add.reduceat(values, starts) / n).clip(low, high)
    sum_squares = np.add.reduceat((values - np.repeat(mean, n)) ** 2, starts)
    return [
        n,
        mean,
        pa.array(np.sqrt(sum_squares / np.maximum(n - 1, 1)), mask=n == 1),
        low,
        high,
    ]

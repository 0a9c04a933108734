"""Classical bootstrap (exactly n draws with replacement) for groups too large for one task.

Each group's values are hash-partitioned into blocks that cover consecutive index ranges. Every
block independently computes how many of a replicate's n draws fall in its range, then samples them
locally. Only one summary row per block and replicate is shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, struct

from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import named, over, quoted
from moodatlas.operators.joins import join_group_summary
from moodatlas.operators.ordering import Distribution
from moodatlas.session import (
    get_compute_partitions,
    rows_per_task,
    get_shuffle_partitions,
)

# Values with at least this frequency are sampled as one binomial count rather than individually.
_FREQUENCY_THRESHOLD = 16
# Block assignment determines which random numbers a value gets, so this must not be configurable.
_VALUES_PER_BLOCK = 25_000


def bootstrap_means(
    distribution: Distribution, replicates: int, seed: int = 0
) -> DataFrame:
    """Return ``n``, ``boot_mean`` and ``boot_se`` per group and ``replicate`` (1-based).

    ``boot_se`` is the resample's standard deviation divided by ``sqrt(n)``, or null if ``n`` is 1.
    """
    if replicates < 1:
        raise ValueError(f"At least one replicate is needed, got {replicates}.")

    @arrow_udf("array<array<double>>")
    def resample(blocks: pa.Array) -> pa.Array:
        sums = [_resample_block(block, replicates).tolist() for block in blocks]
        return pa.array(sums, pa.list_(pa.list_(pa.float64())))

    by = distribution.by
    group_seed = f"xxhash64({', '.join([f'{int(seed)}L', *map(quoted, by)])})"
    block = struct(
        "n",
        "centre",
        "start",
        *named(
            stream=f"shiftrightunsigned({group_seed}, 1)",
            value="members.value",
            weight="members.weight",
        ),
    )
    variance = "try_divide(greatest(sum(sums[1]) - pow(sum(sums[0]), 2) / n, 0), n - 1)"
    return (
        _build_blocks(distribution)
        .select(
            *by,
            "n",
            "centre",
            "low",
            "high",
            posexplode(resample(block)).alias("index", "sums"),
        )
        .groupBy(*by, *named(replicate="index + 1"), "n")
        .agg(
            *named(
                boot_mean=clamp(
                    "max(centre) + sum(sums[0]) / n", "max(low)", "max(high)"
                ),
                boot_se=f"sqrt({variance} / n)",
            )
        )
    )


def _build_blocks(distribution: Distribution) -> DataFrame:
    """Return one row per block, with its sorted ``members`` and its ``start`` offset in the group."""
    counts_df = distribution.counts
    by = distribution.by
    spark = distribution.counts.sparkSession
    num_partitions = max(
        get_compute_partitions(spark),
        min(distribution.size // rows_per_task(spark), get_shuffle_partitions(spark)),
    )
    group_stats_df = counts_df.groupBy(*by).agg(
        *named(
            n="sum(weight)",
            distinct_values="count(*)",
            centre=clamp(
                "sum(weight * value) / sum(weight)", "min(value)", "max(value)"
            ),
            low="min(value)",
            high="max(value)",
        )
    )
    block_count = f"ceil(distinct_values / {_VALUES_PER_BLOCK})"
    bucketed_df = join_group_summary(
        counts_df, group_stats_df, by, size="distinct_values"
    ).select("*", *named(block=f"pmod(xxhash64(value), {block_count})"))
    block_keys = [*by, "block"]
    offsets_df = (
        bucketed_df.groupBy(*block_keys)
        .agg(*named(size="sum(weight)"))
        .select(*block_keys, *named(start=f"sum(size) {over(by, 'block')} - size"))
    )
    return (
        bucketed_df.repartition(num_partitions, *block_keys)
        .groupBy(*block_keys, "n", "centre", "low", "high")
        .agg(*named(members="sort_array(collect_list(struct(value, weight)))"))
        .join(offsets_df.hint("shuffle_hash"), block_keys)
    )


def _resample_block(block: pa.StructScalar, replicates: int) -> np.ndarray:
    """Resample the block's centred values and return their sum and sum of squares per replicate."""
    seed, n, start = (block[name].as_py() for name in ("stream", "n", "start"))
    values = block["value"].values.to_numpy() - block["centre"].as_py()
    weights = block["weight"].values.to_numpy()
    end = start + int(weights.sum())
    draw_counts = _count_draws_below(end, n, seed, replicates) - _count_draws_below(
        start, n, seed, replicates
    )

    is_frequent = weights >= _FREQUENCY_THRESHOLD
    frequent = values[is_frequent]
    rare = np.repeat(values[~is_frequent], weights[~is_frequent])
    probabilities = np.append(len(rare), weights[is_frequent]) / weights.sum()
    rng = np.random.default_rng([seed, 1, start])
    sums = np.empty((replicates, 2))
    for replicate, num_draws in enumerate(draw_counts):
        counts = rng.multinomial(num_draws, probabilities)
        rare_sample = rare[rng.integers(max(len(rare), 1), size=counts[0])]
        sums[replicate] = (
            rare_sample.sum() + counts[1:] @ frequent,
            rare_sample @ rare_sample + counts[1:] @ frequent**2,
        )
    return sums


def _count_draws_below(position: int, n: int, seed: int, replicates: int) -> np.ndarray:
    """Count how many of n uniform draws from ``range(n)`` fall below ``position``, per replicate.

    The range is repeatedly bisected, and its draws are split binomially with a seed derived from
    the midpoint. All blocks therefore agree on the counts without exchanging data.
    """
    low, high = 0, n
    count_below = np.zeros(replicates, dtype=np.int64)
    count_within = np.full(replicates, n)
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, 0, middle])
        count_left = rng.binomial(count_within, (middle - low) / (high - low))
        if position < middle:
            high, count_within = middle, count_left
        else:
            low = middle
            count_below = count_below + count_left
            count_within = count_within - count_left
    return count_below + count_within if position >= high else count_below

"""Uniform random shuffling into exactly sized shards, in pure Spark SQL.

This follows Gustedt, "Efficient sampling of random permutations" (2008). Under a global random
permutation, the row counts sent from each partition to each shard are multivariate hypergeometric.
That communication matrix is sampled directly. Each partition permutes its rows locally and splits
them according to its matrix row, and after a single exchange each shard permutes the rows it received.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.numeric import uniform
from moodatlas.functions.sql import (
    array_literal,
    named_without_pushdown,
    search_sorted,
    named,
    over,
)
from moodatlas.llm.frames import pack_row
from moodatlas.operators.joins import LookupTable
from moodatlas.session import get_shuffle_partitions

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
# Each shard is permuted in runs that are about this many times smaller than an input partition.
_RUNS_PER_PARTITION = 8
_RUNS_PER_TASK = 4
# Number of bisection levels between repartitions of the matrix rows across the cluster.
_BISECTIONS_PER_STAGE = 7


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row, with the larger shards first, and every permutation is
    equally likely. Column values are never inspected, so nulls, duplicates and skewed keys have no
    effect. The result is deterministic for the same seed and identically partitioned input.

    With fewer rows than shards, the last shards are empty. Existing ``shard`` and ``slot`` columns are
    replaced; all others pass through. The matrix has one cell per (partition, shard) pair, which scales
    to a few thousand shards.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, got {num_shards}.")
    permuted_df = checkpoint(
        df.select(
            pack_row(df, "shard", "slot"),
            *named(position="monotonically_increasing_id()"),
        )
        .sortWithinPartitions(expr(f"xxhash64({seed}, 'send', position)"))
        .select("row", *named(position="monotonically_increasing_id()"))
    ).select("*", *named(part=f"int(shiftright(position, {_ROW_BITS}))"))

    row_counts = dict(permuted_df.groupBy("part").count().collect())
    partition_sizes = [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0) + 1)
    ]
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    shard_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]
    matrix_df = communication_matrix(
        df.sparkSession, partition_sizes, shard_sizes, seed
    )
    starts_expr = "aggregate(sent, array(0L), (starts, n) -> array_append(starts, element_at(starts, -1) + n))"
    boundary_lookup = LookupTable(matrix_df.select("part", *named(starts=starts_expr)))

    runs_per_shard = math.ceil(_RUNS_PER_PARTITION * len(partition_sizes) / num_shards)
    shard = search_sorted("starts", f"position % {1 << _ROW_BITS}", num_shards)
    assigned_df = (
        boundary_lookup.join(permuted_df, "part")
        .select(
            "row",
            "position",
            named_without_pushdown(
                shard=shard, draw=f"xxhash64({seed}, 'receive', position)"
            ),
        )
        .select(
            "*", *named(run=f"shard * {runs_per_shard}L + pmod(draw, {runs_per_shard})")
        )
    )
    offset_lookup = LookupTable(
        assigned_df.groupBy("shard", "run")
        .count()
        .select("run", *named(first=f"sum(count) {over(['shard'], 'run')} - count"))
    )
    # Scale the partition count with the number of runs so rows per task stay constant as the input grows.
    return (
        offset_lookup.join(assigned_df, "run")
        .select("*", *named(task=f"int(run div {_RUNS_PER_TASK})"))
        .repartitionById(
            math.ceil(num_shards * runs_per_shard / _RUNS_PER_TASK), "task"
        )
        .select(
            "row",
            "shard",
            *named(
                slot=f"first + row_number() {over(['task', 'run'], 'draw, position')} - 1"
            ),
        )
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    spark: SparkSession,
    partition_sizes: Sequence[int],
    shard_sizes: Sequence[int],
    seed: int = 0,
) -> DataFrame:
    """Return one row per partition ``part``, with the number of rows it sends to each shard in ``sent``.

    Matrix rows sum to ``partition_sizes`` and columns to ``shard_sizes``. The partitions are bisected
    recursively, and each split divides the shard counts by sampling the first half's rows without replacement.
    """
    if sum(partition_sizes) != sum(shard_sizes):
        raise ValueError(
            "The shards must take exactly the rows that the partitions hold."
        )
    df = spark.range(1, numPartitions=1).select(
        *named(
            part="0",
            sizes=array_literal(partition_sizes, "bigint"),
            sent=array_literal(shard_sizes, "bigint"),
        )
    )
    mid = "int(size(sizes) div 2)"
    for level in range(1, (len(partition_sizes) - 1).bit_length() + 1):
        sample = _multivariate_hypergeometric(
            "sent", _array_sum(f"slice(sizes, 1, {mid})"), seed, f"{level}, part"
        )
        split_expr = f"""inline(array(
            struct(part, slice(sizes, 1, {mid}) AS sizes, drawn AS sent),
            struct(part + {mid} AS part, slice(sizes, {mid} + 1, size(sizes)) AS sizes,
                   zip_with(sent, drawn, (quota, gone) -> quota - gone) AS sent)))"""
        df = (
            df.select("*", named_without_pushdown(drawn=sample))
            .selectExpr(split_expr)
            .where("size(sizes) > 0")
        )
        if level % _BISECTIONS_PER_STAGE == 0:
            df = df.repartition(get_shuffle_partitions(spark), "part")
    return df.select("part", "sent")


def hypergeometric(
    total: str, successes: str, draws: str, seed: int, rng_key: str
) -> str:
    """Build a SQL expression that samples from the hypergeometric distribution.

    The result is the number of successes in ``draws`` draws without replacement from ``total`` items,
    of which ``successes`` are successes. It uses weighted reservoir sampling over the possible counts.
    Each replacement probability follows from the ratio of consecutive probabilities, so no factorials
    are needed. Tails with a combined probability below 1e-20 are truncated.
    """
    mean = f"({draws} * double({successes}) / greatest({total}, 1))"
    margin = f"(10 * sqrt({mean}) + 40)"
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {total}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {margin}))"
    ratio = f"try_divide((x + 1D) * ({total} - {successes} - {draws} + x + 1), double({successes} - x) * ({draws} - x))"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        struct(0L AS choice, 1D AS odds),
        (walk, x) -> struct(
            if({uniform(seed, f"{rng_key}, x")} * walk.odds < 1, x, walk.choice) AS choice,
            1 + walk.odds * {ratio} AS odds),
        walk -> walk.choice)"""


def _multivariate_hypergeometric(
    category_sizes: str, draws: str, seed: int, rng_key: str
) -> str:
    """Build a SQL expression that samples per-category counts of ``draws`` items, given an array of category sizes."""
    count_expr = hypergeometric(
        "urn.pool", "marked", "urn.draws", seed, f"{rng_key}, size(urn.taken)"
    )
    return f"""aggregate(
        {category_sizes},
        struct(CAST(array() AS array<bigint>) AS taken, {_array_sum(category_sizes)} AS pool, {draws} AS draws),
        (urn, marked) -> transform(array({count_expr}), n -> struct(
            array_append(urn.taken, n) AS taken, urn.pool - marked AS pool, urn.draws - n AS draws))[0],
        urn -> urn.taken)"""


def _array_sum(counts: str) -> str:
    return f"aggregate({counts}, 0L, (total, n) -> total + n)"

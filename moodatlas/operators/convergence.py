"""Gelman-Rubin potential scale reduction factor (PSRF) for diagnosing chain convergence.

A checkpoint here is a chain length. Every chain is truncated to it and the second halves are
compared, so a factor near 1 means that the chains no longer depend on their initial values
(Brooks and Gelman, 1998).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from moodatlas.functions.numeric import clamp
from moodatlas.functions.sql import double, named
from moodatlas.functions.tails import apply_as_udf, f_quantile
from moodatlas.operators.joins import join_group_summary
from moodatlas.operators.moments import merge_moments, moment_columns
from moodatlas.operators.series import Series
from moodatlas.session import get_compute_partitions

_FIRST_CHECKPOINT = 51
_CURVE_CHECKPOINTS = 50


def scale_reduction(chains: Series, by: Sequence[str]) -> DataFrame:
    """Compute ``psrf`` for each parameter (``by``) at the length of its shortest chain.

    It is null if there is only one chain, the shortest chain has fewer than four values, or the
    within-chain variance is zero.
    """
    return _scale_reduction_factors(chains, by, early_checkpoints=0).select(*by, "psrf")


def scale_reduction_curve(
    chains: Series, by: Sequence[str], level: float = 0.975
) -> DataFrame:
    """Compute ``psrf`` and its upper limit ``psrf_upper`` at up to 50 evenly spaced checkpoints and full length."""
    return (
        _scale_reduction_factors(chains, by, _CURVE_CHECKPOINTS)
        .withColumn("f", apply_as_udf(f_quantile, double(level), "m - 1", "within_df"))
        .select(
            *by,
            "checkpoint",
            "psrf",
            *named(psrf_upper="sqrt(correction * (h - 1 + f * between / within) / h)"),
        )
    )


def _scale_reduction_factors(
    chains: Series, by: Sequence[str], early_checkpoints: int
) -> DataFrame:
    cross_chain_stats_df = (
        _half_chain_moments(chains, by, early_checkpoints)
        .select("*", *named(v="sd * sd"))
        .groupBy(*by, "checkpoint")
        .agg(
            *named(
                m="double(count(*))",
                h="if(checkpoint >= 4 AND count(*) > 1, double(checkpoint div 2), NULL)",
                within="if(checkpoint >= 4 AND count(*) > 1, nullif(avg(v), 0), NULL)",
                var_mean="var_samp(mean)",
                var_v="if(min(v) < max(v), var_samp(v), 0)",
                skew="covar_samp(v, mean * mean) - 2 * avg(mean) * covar_samp(v, mean)",
            )
        )
    )
    uncertainty = """(pow(h - 1, 2) * var_v / m + try_divide(2 * between * between, m - 1)
        + 2 * (h - 1) * (1 + 1 / m) * h / m * skew) / (h * h)"""
    return (
        cross_chain_stats_df.select("*", *named(between="(1 + 1 / m) * h * var_mean"))
        .select(
            "*",
            *named(pooled="((h - 1) * within + between) / h", uncertainty=uncertainty),
        )
        .select(
            "*",
            *named(
                correction="1 + try_divide(2 * uncertainty, 2 * pooled * pooled + uncertainty)",
                within_df="2 * m * within * within * pow(var_v, -1)",
            ),
        )
        .select("*", *named(psrf="sqrt(correction * pooled / within)"))
    )


def _half_chain_moments(
    chains: Series, by: Sequence[str], early_checkpoints: int
) -> DataFrame:
    """Compute the moments of each chain's second half per ``checkpoint``, centred on the parameter mean.

    Each draw contributes to a range of checkpoints (``run``). Draws with the same range are
    pre-aggregated, so summaries rather than draws are replicated per checkpoint. A block within one
    range reuses its precomputed summary, so only blocks that span a boundary are exploded.
    """
    num_candidates = f"(shortest - {_FIRST_CHECKPOINT - 1})"
    schedule_df = (
        chains.blocks.groupBy(*chains.by)
        .agg(*named(n="sum(n)", mean="avg(mean)"))
        .groupBy(*by)
        .agg(*named(total="sum(n)", shortest="min(n)", centre="avg(mean)"))
        .select("*", *named(early=clamp(num_candidates, 0, early_checkpoints)))
        .select(
            "*", *named(step=f"greatest({num_candidates} div greatest(early, 1), 1)")
        )
    )

    def count_early_checkpoints(max_length: str) -> str:
        return clamp(
            f"floor(({max_length} - {_FIRST_CHECKPOINT}) / step) + 1", 0, "early"
        )

    def get_checkpoint_range(position: str) -> str:
        # Checkpoint c covers the positions above ceil(c / 2). A single draw is kept so it yields a null row.
        max_length = f"greatest(2 * ({position}) - 2, 1)"
        last_index = f"if({max_length} >= shortest, early, {count_early_checkpoints(max_length)} - 1)"
        return f"struct({count_early_checkpoints(f'{position} - 1')} AS first, {last_index} AS last)"

    range_keys = [*chains.by, "shortest", "early", "step", "run"]
    in_single_range = (
        f"start + own.n <= shortest AND run = {get_checkpoint_range('start + own.n')}"
    )
    blocks_df = (
        join_group_summary(chains.placed(), schedule_df, by, size="total")
        .where("start < shortest")
        .select("*", *named(run=get_checkpoint_range("start + 1")))
    )
    centred_exprs = {
        name: f"own.{name} - centre" for name in ("mean", "min_value", "max_value")
    }
    range_moments_df = (
        blocks_df.where(f"NOT ({in_single_range})")
        .select("*", posexplode("values").alias("index", "value"))
        .where("start + index < shortest")
        .withColumn("run", expr(get_checkpoint_range("start + index + 1")))
        .groupBy(*range_keys)
        .agg(*moment_columns("value - centre"))
        .unionByName(
            blocks_df.where(in_single_range).select(
                *range_keys, "own.n", "own.sd", *named(**centred_exprs)
            )
        )
        .select("*", "run.*")
        .where("first <= last")
    )
    checkpoint_length = f"{_FIRST_CHECKPOINT} + j * step"
    partial_moments_df = (
        range_moments_df.repartition(
            get_compute_partitions(range_moments_df.sparkSession), *chains.by
        )
        .select("*", *named(j="explode(sequence(first, last))"))
        .where(f"j = early OR {checkpoint_length} < shortest")
        .select("*", *named(checkpoint=f"if(j = early, shortest, {checkpoint_length})"))
    )
    return merge_moments(partial_moments_df, [*chains.by, "checkpoint"])

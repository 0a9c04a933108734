"""Reports on posterior draws: convergence diagnostics, per-chain densities and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.numeric import round_significant
from moodatlas.functions.sql import double, named
from moodatlas.operators.autocorrelation import effective_sample_size
from moodatlas.operators.convergence import scale_reduction
from moodatlas.operators.density import density_curve, density_mode
from moodatlas.operators.intervals import highest_density_intervals
from moodatlas.operators.joins import join_aggregates
from moodatlas.operators.moments import merge_moments, rope_bounds, share_columns
from moodatlas.operators.ordering import Distribution
from moodatlas.operators.series import Series, sort_group_values
from moodatlas.session import run_concurrently


def convergence_report(chains: Series, by: Sequence[str]) -> DataFrame:
    """Return ``chains``, ``n``, ``ess``, ``mcse`` and ``psrf`` for each parameter (``by``).

    ``ess`` is the sum of the chains' effective sample sizes. The Monte Carlo standard error
    ``mcse`` is the pooled standard deviation divided by ``sqrt(ess)``. ``ess_shown`` and
    ``mcse_shown`` are rounded for labels.
    """
    ess_df = (
        effective_sample_size(chains)
        .groupBy(*by)
        .agg(*named(chains="int(count(*))", ess="sum(ess)"))
    )
    pooled_df = join_aggregates(merge_moments(chains.blocks, by), ess_df, by)
    return (
        join_aggregates(pooled_df, scale_reduction(chains, by), by)
        .select(
            *by, "chains", "n", "ess", *named(mcse="try_divide(sd, sqrt(ess))"), "psrf"
        )
        .select(
            "*",
            *named(ess_shown="bround(ess, 1)", mcse_shown=round_significant("mcse", 3)),
        )
    )


def curves_with_intervals(
    distribution: Distribution, mass: float = 0.95, adjust: float = 1.0
) -> DataFrame:
    """Return each group's density curve, with its highest-density interval repeated in every row."""
    intervals_df = highest_density_intervals(distribution, [mass]).drop("n")
    return density_curve(distribution, adjust, beside=intervals_df).select(
        *distribution.by, "point", "bandwidth", "x", "density", "hdi_low", "hdi_high"
    )


def chain_densities(chains: Series, mass: float = 0.95) -> DataFrame:
    """Compute :func:`curves_with_intervals` per chain, to check whether the chains overlap."""
    return curves_with_intervals(sort_group_values(chains, chains.by), mass).drop(
        "bandwidth"
    )


def posterior_summary(
    chains: Series,
    pooled: Distribution,
    mass: float = 0.95,
    comparison: float | None = None,
    rope: tuple[float, float] | None = None,
) -> DataFrame:
    """Return :func:`shape_summary` of the ``pooled`` draws, with the ESS of the concatenated chains."""
    ess_df, shape_df = run_concurrently(
        chains.blocks.sparkSession,
        [
            lambda: checkpoint(
                effective_sample_size(chains.end_to_end(pooled.by)).select(
                    *pooled.by, "ess"
                )
            ),
            lambda: shape_summary(pooled, mass, comparison, rope),
        ],
    )
    return join_aggregates(ess_df, shape_df, pooled.by)


def shape_summary(
    distribution: Distribution,
    mass: float = 0.95,
    comparison: float | None = None,
    rope: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute the summary statistics for each group's posterior plot.

    Returns the mean, median and mode; the highest-density interval; the proportions of draws
    relative to ``comparison`` and the region of practical equivalence ``rope``, null when those are
    omitted; and an axis range that covers the draws and the thresholds.
    """
    rope_low, rope_high = rope_bounds(rope)
    intervals_df = highest_density_intervals(distribution, [mass]).drop("n")
    summary_df = join_aggregates(
        density_mode(distribution, *share_columns(comparison, rope)),
        intervals_df,
        distribution.by,
    )
    thresholds = f"{double(comparison)}, {rope_low}, {rope_high}"
    return summary_df.select(
        *distribution.by,
        "mean",
        "median",
        "mode",
        *named(hdi_mass="mass"),
        "hdi_low",
        "hdi_high",
        *named(comp_val=double(comparison)),
        "p_gt_comp",
        *named(rope_low=rope_low, rope_high=rope_high),
        "p_lt_rope",
        "p_in_rope",
        "p_gt_rope",
        *named(
            axis_low=f"least(min_value, {thresholds})",
            axis_high=f"greatest(max_value, {thresholds})",
        ),
    )


def plot_labels(
    summary_df: DataFrame, by: Sequence[str], centre: str = "mode"
) -> DataFrame:
    """Build posterior plot labels from the output of :func:`shape_summary`.

    ``centre`` is ``mode``, ``median`` or ``mean``. Values are rounded to three significant digits
    and percentages to one decimal place. A label is null if any of its inputs is null.
    """
    if centre not in ("mode", "median", "mean"):
        raise ValueError(f"The centre must be mode, median or mean, got {centre!r}.")

    def format_value(name: str) -> str:
        return f"string({round_significant(name, 3)})"

    def format_percent(proportion: str) -> str:
        return f"concat(bround(100 * ({proportion}), 1), '%')"

    def format_inequality(*parts: str) -> str:
        return " || ' < ' || ".join(parts)

    hdi_range = f"{format_value('hdi_low')} || ' to ' || {format_value('hdi_high')}"
    return summary_df.select(
        *by,
        *named(
            centre_label=f"'{centre} = ' || {format_value(centre)}",
            hdi_label=f"{format_percent('hdi_mass')} || ' HDI ' || {hdi_range}",
            comparison_label=format_inequality(
                format_percent("1 - p_gt_comp"),
                format_value("comp_val"),
                format_percent("p_gt_comp"),
            ),
            rope_label=format_inequality(
                format_percent("p_lt_rope"),
                "rope_low",
                format_percent("p_in_rope"),
                "rope_high",
                format_percent("p_gt_rope"),
            ),
        ),
    )

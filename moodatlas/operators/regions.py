"""State-level tables: rankings, postal codes, living conditions, and chart and map data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, upper

from moodatlas.checkpoints import checkpoint
from moodatlas.functions.numeric import round_for_ranking, finite_or_null
from moodatlas.functions.sql import named, quoted
from moodatlas.operators.ordering import with_positions
from moodatlas.operators.ranking import (
    COLOUR_CLASSES,
    order_by_mean,
    with_colour_classes,
)


def select_states(df: DataFrame, state_names: Sequence[str]) -> DataFrame:
    """Keep rows whose uppercase ``state`` equals one of ``state_names``, which may be in any case."""
    return df.where(col("state").isin([upper(lit(name)) for name in state_names]))


def with_state_codes(
    states_df: DataFrame, codes_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the postal ``code``, joining on the uppercase state name rather than row position."""
    return states_df.join(
        codes_df.select(*named(state="upper(state)"), "code"), "state", how
    )


def with_factors(
    states_df: DataFrame, codes_df: DataFrame, factors_df: DataFrame
) -> DataFrame:
    """Add each state's ``code`` and factors, nulling non-finite factors and dropping unmatched states."""
    factor_exprs = {
        name: finite_or_null(quoted(name))
        for name in factors_df.columns
        if name != "code"
    }
    joined_df = with_state_codes(states_df, codes_df, "inner").join(
        factors_df.select("code", *named(**factor_exprs)), "code"
    )
    return joined_df.select(*states_df.columns, "code", *factor_exprs)


def with_happy_rank(states_df: DataFrame) -> DataFrame:
    """Add ``happy_rank``, where 1 is the highest ``avg_sent``, breaking ties by ascending state name."""
    return with_positions(states_df, happy_rank=order_by_mean("avg_sent", "state"))


def state_ranking(scores_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each state's row count and mean score, and its rank by count, mean and name.

    ``avg_sent`` ignores missing scores, whereas ``strict_avg`` is null if any score is missing.
    ``bar_position`` ranks by ascending mean. Rows with a null state are excluded.
    """
    weight_expr = quoted(weight) if weight else "1L"
    score_expr = finite_or_null("score")
    states_df = (
        scores_df.where("state IS NOT NULL")
        .groupBy("state")
        .agg(
            *named(
                n=f"sum({weight_expr})",
                n_missing=f"sum(if({score_expr} IS NULL, {weight_expr}, 0))",
                total=f"sum({weight_expr} * {score_expr})",
            )
        )
        .select(
            "state",
            "n",
            "n_missing",
            *named(avg_sent="try_divide(total, n - n_missing)"),
        )
        .select("*", *named(strict_avg="if(n_missing = 0, avg_sent, NULL)"))
    )
    return with_positions(
        states_df,
        size_rank=["n", "state"],
        happy_rank=order_by_mean("avg_sent", "state"),
        bar_position=order_by_mean("avg_sent", "state", highest_first=False),
        name_position=["state"],
    )


def build_bar_chart_table(
    regions_df: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    """Return ``position, label, value`` rows for a ranked bar chart, sorted by ascending value."""
    bars_df = regions_df.select(
        *named(label=quoted(label_col), value=quoted(value_col))
    )
    ranked_df = with_positions(
        bars_df, position=order_by_mean("value", "label", highest_first=False)
    )
    return ranked_df.select("position", "label", "value").orderBy("position")


def build_choropleth_table(
    regions_df: DataFrame, num_classes: int = COLOUR_CLASSES
) -> DataFrame:
    """Add the colour class ``map_class`` and the ``hover`` text to rows of ``region`` and ``value``."""
    missing_cols = [
        name for name in ("region", "value") if name not in regions_df.columns
    ]
    if missing_cols:
        raise ValueError(
            f"A map table needs the columns region and value; missing: {missing_cols}."
        )
    display_expr = f"round({round_for_ranking('double(value)')}, 4)"
    hover_expr = f"concat_ws('<br>', region, if(value IS NULL, NULL, printf('%.4f', {display_expr})))"
    classified_df = with_colour_classes(
        checkpoint(regions_df), round_for_ranking("value"), num_classes
    )
    return classified_df.select("*", *named(hover=hover_expr))

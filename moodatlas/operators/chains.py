"""Select, order and reshape sampler output.

Draws are stored in long format as ``fit..., param, chain, iter, value``, where ``fit`` stands for
the key columns that identify a model fit. A series is the finite values of one fit, parameter and
chain, ordered by ``iter``. Its values are treated as consecutive even if ``iter`` has gaps.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, posexplode, when

from moodatlas.functions.numeric import finite_or_null
from moodatlas.functions.sql import named, quoted
from moodatlas.operators.ordering import with_row_numbers
from moodatlas.operators.series import Series
from moodatlas.session import get_compute_partitions

_DRAWS_PER_RUN = 65_536


def chain_length(chains: int, num_draws: int) -> int:
    """Return the length each chain needs to produce at least ``num_draws`` draws in total."""
    if chains < 1 or num_draws < 1:
        raise ValueError(
            f"Chains and draws must be positive, got {chains} and {num_draws}."
        )
    return math.ceil(num_draws / chains)


def plan_runs(
    fits_df: DataFrame, by: Sequence[str], chains: int, num_draws: int
) -> DataFrame:
    """Split each fit's draws into runs (``chain, first_iter, last_iter``) partitioned across the cluster."""
    length = chain_length(chains, num_draws)
    return (
        fits_df.select("*", *named(chain=f"explode(sequence(1, {chains}))"))
        .select(
            "*", *named(first_iter=f"explode(sequence(1L, {length}, {_DRAWS_PER_RUN}))")
        )
        .select(
            "*", *named(last_iter=f"least({length}, first_iter + {_DRAWS_PER_RUN - 1})")
        )
        .repartition(
            get_compute_partitions(fits_df.sparkSession), *by, "chain", "first_iter"
        )
    )


def select_parameter(
    draws_df: DataFrame, param: str, chain: int | None = None
) -> DataFrame:
    """Filter to one parameter and optionally one chain. Raise ``ValueError`` if no fit has ``param``."""
    param_df = draws_df.where(col("param") == param)
    if param_df.isEmpty():
        raise ValueError(f"No fit has a parameter named {param!r}.")
    return param_df if chain is None else param_df.where(col("chain") == chain)


def trace(chains: Series) -> DataFrame:
    """Return trace plot data: each finite draw with its position ``draw_no`` in its series."""
    draws_df = chains.placed().select(
        *chains.by, "start", posexplode(arrays_zip("iter", "values"))
    )
    return draws_df.select(
        *chains.by, "col.iter", *named(draw_no="start + pos + 1", value="col.values")
    )


def to_matrix(
    draws_df: DataFrame, fit_keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot each fit's draws to wide format; ``columns`` maps parameters to column names.

    There is one row per chain and iteration, numbered by ``row_no`` in that order. Missing and
    non-finite draws are null.
    """
    value = expr(finite_or_null("value"))
    pivot_columns = [
        F.max(when(col("param") == param, value)).alias(name)
        for param, name in columns.items()
    ]
    matrix_df = draws_df.groupBy(*fit_keys, "chain", "iter").agg(*pivot_columns)
    return with_row_numbers(matrix_df, fit_keys, ["chain", "iter"]).select(
        *fit_keys, "chain", "iter", col("position").alias("row_no"), *columns.values()
    )


def from_matrix(
    matrix_df: DataFrame, fit_keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot the output of :func:`to_matrix` back to long format, dropping null values."""
    value_columns = [col(quoted(name)).alias(param) for param, name in columns.items()]
    return (
        matrix_df.unpivot([*fit_keys, "chain", "iter"], value_columns, "param", "value")
        .where("value IS NOT NULL")
        .select(*fit_keys, "param", "chain", "iter", "value")
    )

"""Multiple imputation of factor files, with pooled means whose standard errors account for missing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from moodatlas.checkpoints import checkpoint
from moodatlas.operators.imputation import impute_multiple
from moodatlas.operators.pooling import pooled_means
from moodatlas.sources.factors import read_factors
from moodatlas.sources.folders import write_tables


def complete_factors(
    spark: SparkSession,
    factors: str,
    output: str,
    key: str = "area_id",
    by: Sequence[str] = (),
    times: int = 5,
    sweeps: int = 5,
    level: float = 0.95,
    seed: int = 0,
) -> dict[str, DataFrame]:
    """Run multiple imputation on factor files and pool each factor's mean.

    ``key`` is the row identifier and ``by`` lists the grouping columns for the means; both use the
    normalised column names. Every other numeric column is treated as a factor, and string columns
    pass through unchanged. Returns the ``completed`` and ``means`` tables.
    """
    df = read_factors(spark, factors)
    if missing_cols := [name for name in (key, *by) if name not in df.columns]:
        raise ValueError(f"{factors} lacks the columns {', '.join(missing_cols)}.")
    factor_cols = [
        field.name
        for field in df.drop(key, *by).schema
        if isinstance(field.dataType, NumericType)
    ]
    if not factor_cols:
        raise ValueError(f"{factors} has no numeric column to complete.")
    options = {
        "times": times,
        "sweeps": sweeps,
        "draw_coefficients": True,
        "seed": seed,
    }
    imputed_df = checkpoint(impute_multiple(df, key, factor_cols, **options))
    return write_tables(
        {
            "completed": imputed_df,
            "means": pooled_means(imputed_df, factor_cols, by, level),
        },
        output,
    )

"""Read posterior draws from Parquet in long (one row per value) or wide (one column per parameter) format."""

from pyspark.sql import DataFrame, SparkSession

from moodatlas.operators.chains import from_matrix
from moodatlas.sources.tables import require_columns

# Key columns that can identify a fit: a numeric ID or the fitted state.
FIT_KEYS = ("fit_id", "state")


def read_draws(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Return draws in long format and the key columns that identify each parameter of a fit.

    Accepts long or wide input. Raises ``ValueError`` if a required column is missing.
    """
    draws = spark.read.parquet(path)
    fit_keys = [name for name in FIT_KEYS if name in draws.columns] or [FIT_KEYS[0]]
    param_cols = [name for name, dtype in draws.dtypes if dtype in ("float", "double")]
    if param_cols and not {"param", "value"} & set(draws.columns):
        require_columns(draws, [*fit_keys, "chain", "iter"], path)
        draws = from_matrix(draws, fit_keys, {name: name for name in param_cols})
    required_cols = [*fit_keys, "param", "chain", "iter", "value"]
    require_columns(draws, required_cols, path)
    return draws.select(*required_cols), [*fit_keys, "param"]

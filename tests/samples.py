"""Small synthetic datasets with edge cases that break naive implementations."""

import math

import numpy as np
import pyarrow as pa

from tests.support import read_pandas_table


def make_edge_case_groups() -> dict[str, np.ndarray]:
    """Return samples with heavy ties, outliers, gaps, a large offset, or very few values."""
    rng = np.random.default_rng(7)
    return {
        "hot": np.append(np.zeros(500), rng.normal(0.1, 0.4, 900).round(2)),
        "smooth": rng.gamma(2, 1, 300),
        "far from zero": 3e4 + rng.normal(0, 1, 200),
        "outlier": np.append(rng.normal(0, 0.01, 99), 9.0),
        "mostly tied": np.append(np.full(97, 0.25), [-1, 0.5, 1]),
        "two humps": np.append(rng.normal(-5, 0.1, 30), rng.normal(5, 0.1, 90)),
        "even": np.arange(1.0, 21),
        "constant": np.full(30, 0.1),
        "zeros": np.array([0.0, -0.0, 0.0]),
        "pair": np.array([-0.5, 0.5]),
        "single": np.array([0.3]),
    }


def create_scores_df(spark, groups: dict[str, np.ndarray]):
    """Create a randomly ordered ``state, score`` DataFrame, adding invalid rows that every statistic must exclude."""
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    state = next(iter(groups), "none")
    rows += [
        (state, None),
        (state, math.nan),
        (state, -math.inf),
        (None, 0.5),
        ("unusable", math.inf),
    ]
    rows = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    return create_jvm_df(spark, rows, "state string, score double")


def create_jvm_df(spark, rows: list, schema: str):
    """Create a JVM-backed DataFrame, so that reading it starts no Python workers."""
    empty_table = spark.sql(
        f"SELECT inline(from_json('[]', 'array<struct<{schema}>>'))"
    ).toArrow()
    records = [dict(zip(empty_table.schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, empty_table.schema))


def scores_by_state(data_dir: str) -> dict[str, np.ndarray]:
    """Read the finite scores in a data directory, grouped by upper-cased state."""
    scores = read_pandas_table(data_dir, "scores")
    scores = scores[np.isfinite(scores.score)]
    return {
        state: group.score.to_numpy()
        for state, group in scores.groupby(scores.state.str.upper())
    }


def group_draws(draws, *key_cols: str) -> dict[tuple, np.ndarray]:
    """Group the finite draws in a pandas DataFrame by ``key_cols``, ordered by chain and iteration."""
    draws = draws[np.isfinite(draws.value)].sort_values(["chain", "iter"])
    return {key: group.value.to_numpy() for key, group in draws.groupby(list(key_cols))}

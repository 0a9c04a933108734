"""Imputation by chained predictive mean matching (van Buuren and Groothuis-Oudshoorn, 2011).

Missing values are initialised to the column mean. In each sweep every incomplete column, left to
right, is regressed on the current values of the other columns, and each missing value is copied from
a donor: an observed row with one of the nearest predictions. Observed values never change, and every
imputed value occurs in the observed data.

Each step runs one action with one shuffle, regardless of table size, and covers all imputations.
Incomplete rows are range-partitioned by prediction, and donors are replicated to the ranges that may
need them. The regression and donor pool use the whole table. Rows are checkpointed and shuffled as
binary blocks, with complete rows checkpointed only once. Each checkpoint also collects the metrics used
to plan the next step: cross-product sums and the current values of a fixed, bounded sample of rows.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from moodatlas.checkpoints import checkpoint_with_metrics
from moodatlas.functions.numeric import finite_or_null, uniform
from moodatlas.functions.sql import double, named, quoted
from moodatlas.operators.ordering import compute_range_boundaries, range_sample_fraction
from moodatlas.session import rows_per_task, run_concurrently

# Ridge penalty added to the diagonal of the standardised regression, for stability with collinear columns.
_RIDGE = 1e-5
# Seeded prediction noise, in standard deviations. Breaks ties so that a hot value can span several ranges.
_JITTER = 1e-8
_MISSING_PER_BATCH = 100_000
_RANGES_PER_TASK = 4
# Sentinel ID for blocks shared by all imputations.
_SHARED_IMPUTATION_ID = 0
_DONOR_DTYPE = np.dtype([("prediction", float), ("value", float)])
_BLOCK_SCHEMA = pa.schema(
    {
        "imputation": pa.int32(),
        "rows": pa.binary(),
        "sums": pa.binary(),
        "sample": pa.binary(),
    }
)
_RANGE_SLICE_SCHEMA = pa.schema(
    {
        "imputation": pa.int32(),
        "range": pa.int32(),
        "rows": pa.binary(),
        "offers": pa.binary(),
    }
)


def impute(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    predictors: Sequence[str] = (),
    *,
    sweeps: int = 5,
    donors: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Impute null and non-finite values in ``columns``; a column with no observed values stays null.

    ``key`` must uniquely identify a row. ``predictors`` are used in the regression but are not imputed.
    """
    options = {"times": 1, "sweeps": sweeps, "donors": donors, "seed": seed}
    return impute_multiple(rows, key, columns, predictors, **options).drop("imputation")


def impute_multiple(
    rows: DataFrame,
    key: str,
    columns: Sequence[str],
    predictors: Sequence[str] = (),
    *,
    times: int = 5,
    sweeps: int = 5,
    donors: int = 5,
    draw_coefficients: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return ``times`` independent results of :func:`impute`, numbered from 1 in the ``imputation`` column.

    With ``draw_coefficients``, donor predictions still use the fitted coefficients, while missing values
    use a posterior draw. The imputations then also reflect parameter uncertainty, which is required
    for pooling standard errors. The draws need no extra pass or shuffle.
    """
    if times < 1:
        raise ValueError("The number of imputations must be positive.")
    problem = _ImputationProblem(
        rows, key, columns, predictors, sweeps, donors, seed, draw_coefficients
    )
    return problem.completed(
        _impute_by_ranges(problem, times) if problem.targets else None, times
    )


def impute_summary(
    summary: DataFrame,
    key: str,
    columns: Sequence[str],
    predictors: Sequence[str] = (),
    *,
    sweeps: int = 5,
    donors: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Compute the result of :func:`impute` in a single task, for a table already aggregated to one row per state."""
    problem = _ImputationProblem(
        summary, key, columns, predictors, sweeps, donors, seed
    )
    return problem.completed(
        _impute_in_one_task(problem) if problem.targets else None, 1
    ).drop("imputation")


@dataclass(frozen=True)
class _Variables:
    """Per-variable means and standard deviations, and the binary record layout used by tasks."""

    mean: np.ndarray
    sd: np.ndarray

    @property
    def record(self) -> np.dtype:
        array_fields = [("gaps", bool, self.mean.shape), ("x", float, self.mean.shape)]
        return np.dtype(
            [("_row", np.int64), ("ticket", float), ("in_sample", bool), *array_fields],
            align=True,
        )

    def packed(self, table: pa.Table) -> np.ndarray:
        rows = np.zeros(len(table), self.record)
        for name in self.record.names:
            column = table[name].combine_chunks()
            shape = rows[name].shape
            rows[name] = (
                (column.flatten() if shape[1:] else column)
                .to_numpy(zero_copy_only=False)
                .reshape(shape)
            )
        return rows

    def sums(self, rows: np.ndarray, target: int) -> np.ndarray:
        """Return the Gram matrix of (1, standardised variables) over the rows where ``target`` is observed."""
        observed = rows["x"][~rows["gaps"][:, target]]
        design_matrix = np.column_stack(
            [np.ones(len(observed)), (observed - self.mean) / self.sd]
        )
        return design_matrix.T @ design_matrix

    def block(
        self, imputation: int, rows: np.ndarray, next_target: int
    ) -> pa.RecordBatch:
        arrays = rows, self.sums(rows, next_target), rows[rows["in_sample"]]
        return pa.record_batch(
            [[imputation], *([array.tobytes()] for array in arrays)],
            schema=_BLOCK_SCHEMA,
        )


@dataclass(frozen=True)
class _ImputationStep:
    """One update of one column. Per-row random numbers are fractional parts of multiples of the uniform ``ticket``.

    ``deviation`` holds the offsets added to the fitted intercept and slopes when predicting missing values.
    """

    target: int
    donors: int
    mean: np.ndarray
    slopes: np.ndarray
    jitter_multiple: float
    pick_multiple: float
    deviation: np.ndarray | None = None

    def predictions(self, rows: np.ndarray) -> np.ndarray:
        """Predict the target, summing column by column for bit-identical results in every block and on the driver."""

        def linear_predictor(slopes: np.ndarray) -> np.ndarray:
            return sum(
                slope * (x - mean)
                for slope, x, mean in zip(slopes, rows["x"].T, self.mean)
            )

        fitted = linear_predictor(self.slopes)
        if self.deviation is not None:
            fitted += rows["gaps"][:, self.target] * (
                self.deviation[0] + linear_predictor(self.deviation[1:])
            )
        return fitted + _JITTER * np.modf(rows["ticket"] * self.jitter_multiple)[0]

    def offers(self, rows: np.ndarray, predictions: np.ndarray) -> np.ndarray:
        """Return the donor pool as (prediction, observed value) records, sorted by prediction."""
        observed_idx = np.flatnonzero(~rows["gaps"][:, self.target])
        observed_idx = observed_idx[predictions[observed_idx].argsort()]
        return np.rec.fromarrays(
            [predictions[observed_idx], rows["x"][observed_idx, self.target]],
            dtype=_DONOR_DTYPE,
        )

    def fill(self, rows: np.ndarray, donor_pool: np.ndarray) -> None:
        """Impute each missing value in place from one of its nearest donors; distance ties favour the lower value."""
        donor_pool = donor_pool[
            np.lexsort([donor_pool["value"], donor_pool["prediction"]])
        ]
        donor_preds, values = (
            np.pad(donor_pool[name], self.donors, constant_values=np.inf)
            for name in _DONOR_DTYPE.names
        )
        missing_idx = np.flatnonzero(rows["gaps"][:, self.target])
        for chunk in np.split(
            missing_idx, range(_MISSING_PER_BATCH, len(missing_idx), _MISSING_PER_BATCH)
        ):
            missing_preds = self.predictions(rows[chunk])[:, None]
            candidate_idx = donor_pool["prediction"].searchsorted(
                missing_preds
            ) + np.arange(2 * self.donors)
            nearest = np.lexsort(
                [
                    values[candidate_idx],
                    np.abs(donor_preds[candidate_idx] - missing_preds),
                ]
            )
            ranks = (
                rows["ticket"][chunk]
                * self.pick_multiple
                % 1
                * min(self.donors, len(donor_pool))
            ).astype(int)
            rows["x"][chunk, self.target] = values[
                candidate_idx[:, 0] + nearest[np.arange(len(chunk)), ranks]
            ]


@dataclass(frozen=True)
class _Ranges:
    """Range bounds: range r covers predictions in ``[ends[r], ends[r + 1])`` and donors in ``[lowest[r], highest[r]]``."""

    ends: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, step: _ImputationStep, sample: np.ndarray) -> "_Ranges":
        """Build ranges from a sample, extending donor bounds by ``step.donors`` sampled donors on each side.

        The full table contains every sampled donor, so the nearest donors always fall within these bounds.
        """
        predictions = step.predictions(sample)
        bounds = np.concatenate(
            [[-np.inf], compute_range_boundaries(predictions), [np.inf]]
        )
        donor_preds = step.offers(sample, predictions)["prediction"]
        padded = np.pad(donor_preds, step.donors, constant_values=(-np.inf, np.inf))
        idx = donor_preds.searchsorted(bounds)
        return cls(bounds, padded[idx[:-1]], padded[idx[1:] + 2 * step.donors - 1])

    def pieces(
        self, imputation: int, step: _ImputationStep, rows: np.ndarray
    ) -> pa.RecordBatch:
        """Split a block into per-range slices of rows and donors. Only incomplete rows are shuffled in full."""
        predictions = step.predictions(rows)
        pool = step.offers(rows, predictions)
        incomplete_idx = np.flatnonzero(rows["gaps"].any(axis=1))
        incomplete_idx = incomplete_idx[predictions[incomplete_idx].argsort()]
        offsets = predictions[incomplete_idx].searchsorted(self.ends)
        spans = pool["prediction"].searchsorted(self.lowest), pool[
            "prediction"
        ].searchsorted(self.highest, "right")
        used = np.flatnonzero((offsets[:-1] < offsets[1:]) | (spans[0] < spans[1]))
        slices = _pack_slices(
            rows[incomplete_idx], offsets[used], offsets[used + 1]
        ), _pack_slices(pool, spans[0][used], spans[1][used])
        return pa.record_batch(
            [np.full(len(used), imputation), used, *slices], schema=_RANGE_SLICE_SCHEMA
        )


class _ImputationProblem:
    """The checkpointed input table, its variable statistics, and the target column of each step."""

    def __init__(
        self,
        rows,
        key,
        columns,
        predictors,
        sweeps,
        donors,
        seed,
        draw_coefficients=False,
    ):
        if min(sweeps, donors) < 1:
            raise ValueError("The numbers of sweeps and donors must be positive.")
        self._cells = exprs = [
            f"double({finite_or_null(quoted(name))})"
            for name in [*columns, *predictors]
        ]
        # Round to single precision so that summation order does not affect the imputed values.
        self.table, metrics = checkpoint_with_metrics(
            rows.withColumn("_row", monotonically_increasing_id()),
            size="count(*)",
            observed=_array_expr(f"count({expr})" for expr in exprs),
            mean=_array_expr(f"float(coalesce(avg({expr}), 0))" for expr in exprs),
            sd=_array_expr(
                f"coalesce(nullif(float(stddev_pop({expr})), 0), 1)" for expr in exprs
            ),
        )
        self._key = quoted(key)
        self._seed = seed
        self._columns = columns
        self._donors = donors
        self._draw_seed = seed % 2**64 if draw_coefficients else None
        self.size = metrics["size"]
        self.variables = _Variables(np.array(metrics["mean"]), np.array(metrics["sd"]))
        self.targets = [
            i for i in range(len(columns)) if 0 < metrics["observed"][i] < self.size
        ] * sweeps

    def start(self, sample_fraction: float) -> DataFrame:
        """Build the initial state: the mean-imputed variables ``x`` and the mask ``gaps`` of values to impute."""
        expr_means = list(zip(self._cells, self.variables.mean))
        return self.table.select(
            "_row",
            *named(
                ticket=uniform(self._seed, self._key),
                in_sample=f"{uniform(self._seed, f'{self._key}, 1')} < {double(sample_fraction)}",
                gaps=_array_expr(
                    f"{expr} IS NULL" if i in self.targets else "false"
                    for i, (expr, _) in enumerate(expr_means)
                ),
                x=_array_expr(
                    f"coalesce({expr}, {double(mean)})" for expr, mean in expr_means
                ),
            ),
        )

    def completed(self, imputed_df: DataFrame | None, times: int) -> DataFrame:
        """Replicate the table per imputation, filling missing values from the ``_filled`` arrays in ``imputed_df``."""
        result = self.table.select(
            "*", *named(imputation=f"explode(sequence(1, {times}))")
        )
        if imputed_df is not None:
            result = result.join(
                imputed_df.hint("shuffle_hash"), ["_row", "imputation"], "left"
            )

        def fill_column(i: int, name: str) -> Column:
            imputed = F.expr(f"_filled[{i}]" if i in self.targets else "NULL").cast(
                self.table.schema[name].dataType
            )
            return coalesce(F.expr(finite_or_null(quoted(name))), imputed)

        result = result.withColumns(
            {name: fill_column(i, name) for i, name in enumerate(self._columns)}
        )
        return result.select(
            *map(quoted, self.table.drop("_row").columns), "imputation"
        )

    def solver(self):
        """Return :func:`_fit_step` bound to this problem's settings, as a callable that can be serialised to tasks."""
        return partial(
            _fit_step, self.variables, self.targets, self._donors, self._draw_seed
        )


def _fit_step(
    variables: _Variables,
    targets: list[int],
    donors: int,
    draw_seed: int | None,
    imputation: int,
    number: int,
    sums: np.ndarray,
) -> _ImputationStep:
    """Fit step ``number`` from the table's :meth:`_Variables.sums`, rounding to remove summation-order noise."""
    target = targets[number]
    sums = sums.reshape(len(variables.mean) + 1, -1)
    means = sums[0, 1:] / sums[0, 0]
    covariance = (
        sums[1:, 1:] / sums[0, 0] - np.outer(means, means) + _RIDGE * np.eye(len(means))
    )
    slopes = np.zeros(len(means))
    is_predictor = np.arange(len(means)) != target
    slopes[is_predictor] = np.linalg.solve(
        covariance[np.ix_(is_predictor, is_predictor)], covariance[is_predictor, target]
    )
    multipliers = np.random.default_rng([imputation, number]).uniform(1e3, 1e4, 2)
    step = _ImputationStep(
        target, donors, variables.mean, slopes.round(7) / variables.sd, *multipliers
    )
    if draw_seed is None:
        return step

    # Under a flat prior the residual variance is inverse chi-squared and the coefficients are conditionally normal.
    rng = np.random.default_rng([imputation, number, draw_seed, 1])
    slope_offsets = np.zeros(len(means))
    residual_variance = max(
        covariance[target, target] - _RIDGE - slopes @ covariance[:, target], 0
    )
    scale = math.sqrt(
        residual_variance / rng.chisquare(max(sums[0, 0] - len(means), 1))
    )
    cholesky_factor = np.linalg.cholesky(covariance[np.ix_(is_predictor, is_predictor)])
    slope_offsets[is_predictor] = scale * np.linalg.solve(
        cholesky_factor.T, rng.standard_normal(len(cholesky_factor))
    )
    deviation = np.append(
        scale * rng.standard_normal() - slope_offsets @ means, slope_offsets
    )
    return replace(step, deviation=deviation.round(7) / np.append(1, variables.sd))


def _impute_by_ranges(problem: _ImputationProblem, times: int) -> DataFrame:
    spark = problem.table.sparkSession
    variables = problem.variables
    targets = problem.targets
    fit_step = problem.solver()
    initial_df = problem.start(
        range_sample_fraction(spark, times * problem.size, least_ranges=2 * times)
    )
    pack = partial(_build_initial_blocks, variables, targets[0], rows_per_task(spark))
    subsets = (
        initial_df.where(f"array_contains(gaps, true) = {has_missing}")
        for has_missing in (False, True)
    )
    (complete, complete_stats), (incomplete, incomplete_stats) = run_concurrently(
        spark,
        [
            partial(
                _checkpoint_blocks,
                df.mapInArrow(pack, from_arrow_schema(_BLOCK_SCHEMA)),
            )
            for df in subsets
        ],
    )
    for number in range(len(targets)):
        plans = {}
        for imputation in range(1, times + 1):
            stats = [
                row
                for row in complete_stats + incomplete_stats
                if row.imputation in (_SHARED_IMPUTATION_ID, imputation)
            ]
            step = fit_step(
                imputation, number, sum(np.frombuffer(row.sums) for row in stats)
            )
            plans[imputation] = step, _Ranges.of(
                step, _unpack_records([row.sample for row in stats], variables.record)
            )
        next_target = targets[(number + 1) % len(targets)]
        incomplete, incomplete_stats = _checkpoint_blocks(
            _apply_imputation_step(
                complete.union(incomplete), variables, plans, next_target
            )
        )

    def unpack_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_imputed_batch(*block) for block in _unpack_blocks(batches, variables)
        )

    return incomplete.mapInArrow(
        unpack_results, "_row long, imputation int, _filled array<double>"
    )


def _apply_imputation_step(
    blocks: DataFrame,
    variables: _Variables,
    plans: dict[int, tuple[_ImputationStep, _Ranges]],
    next_target: int,
) -> DataFrame:
    """Run one step of every imputation and return the updated blocks of incomplete rows."""

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_imputation, rows in _unpack_blocks(batches, variables):
            for imputation, (step, ranges) in plans.items():
                if block_imputation in (_SHARED_IMPUTATION_ID, imputation):
                    yield ranges.pieces(imputation, step, rows)

    def impute_range(slices: pa.Table) -> pa.Table:
        imputation = slices["imputation"][0].as_py()
        rows = _unpack_records(slices["rows"].to_pylist(), variables.record)
        plans[imputation][0].fill(
            rows, _unpack_records(slices["offers"].to_pylist(), _DONOR_DTYPE)
        )
        return pa.table(variables.block(imputation, rows, next_target))

    n_ranges = sum(len(ranges.lowest) for _, ranges in plans.values())
    return (
        blocks.mapInArrow(split_by_range, from_arrow_schema(_RANGE_SLICE_SCHEMA))
        .repartition(math.ceil(n_ranges / _RANGES_PER_TASK), "imputation", "range")
        .groupBy("imputation", "range")
        .applyInArrow(impute_range, from_arrow_schema(_BLOCK_SCHEMA))
    )


def _checkpoint_blocks(blocks: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Checkpoint the blocks and collect each block's cross-product sums and sampled rows."""
    checkpointed, metrics = checkpoint_with_metrics(
        blocks, notes="collect_list(struct(imputation, sums, sample))"
    )
    return checkpointed, metrics["notes"]


def _build_initial_blocks(
    variables: _Variables,
    target: int,
    block_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield variables.block(
                _SHARED_IMPUTATION_ID,
                variables.packed(pa.Table.from_batches(buffer)),
                target,
            )
            buffer = []
    if buffer:
        yield variables.block(
            _SHARED_IMPUTATION_ID,
            variables.packed(pa.Table.from_batches(buffer)),
            target,
        )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch], variables: _Variables
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for imputation, rows in zip(batch["imputation"].to_pylist(), batch["rows"]):
            yield imputation, np.frombuffer(rows.as_buffer(), variables.record)


def _unpack_records(buffers: list[bytes], dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(bytearray().join(buffers), dtype)


def _pack_slices(
    records: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    buffer = records.tobytes()
    itemsize = records.itemsize
    return [
        buffer[start:end]
        for start, end in zip((itemsize * starts).tolist(), (itemsize * ends).tolist())
    ]


def _to_imputed_batch(imputation: int, rows: np.ndarray) -> pa.RecordBatch:
    values = rows["x"].ravel()
    filled = pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, rows["x"].shape[1]), values
    )
    imputation_ids = np.full(len(rows), imputation, np.int32)
    return pa.record_batch(
        {"_row": rows["_row"], "imputation": imputation_ids, "_filled": filled}
    )


def _impute_in_one_task(problem: _ImputationProblem) -> DataFrame:
    variables = problem.variables
    targets = problem.targets
    fit_step = problem.solver()

    def impute_table(table: pa.Table) -> pa.Table:
        rows = variables.packed(table)
        for number, target in enumerate(targets):
            step = fit_step(1, number, variables.sums(rows, target))
            step.fill(rows, step.offers(rows, step.predictions(rows)))
        return pa.table(_to_imputed_batch(1, rows))

    single_group = (
        problem.start(0).withColumn("imputation", lit(1)).groupBy("imputation")
    )
    return single_group.applyInArrow(
        impute_table, "_row long, imputation int, _filled array<double>"
    )


def _array_expr(exprs: Iterable[str]) -> str:
    return f"array({', '.join(exprs)})"

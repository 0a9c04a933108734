"""Autocorrelation and effective sample size for series of any length.

Each series is split into segments that overlap by the maximum lag. Lagged products are summed per
segment, and the partial sums are aggregated into the series' autocovariances.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, posexplode, posexplode_outer, struct

from moodatlas.functions.sql import named
from moodatlas.operators.series import Series

_SEGMENT_LENGTH = 16_384
# A series is treated as uninformative if the residual standard deviation of a linear fit is below this.
_LINEARITY_TOLERANCE = 1.5e-8


def autocorrelation(series: Series) -> DataFrame:
    """Compute the autocorrelation per series and ``lag``, from 0 to ``min(n - 1, 10 log10 n)``.

    ``autocovariance`` is centred on the series mean and uses the divisor n. ``acf`` is the
    autocovariance normalised by its value at lag 0, and is null for a constant series.
    """
    return (
        _autocovariances(series)
        .select(
            *series.by, *named(variance="covariances[0]"), posexplode("covariances")
        )
        .select(
            *series.by,
            *named(lag="pos", autocovariance="col", acf="try_divide(col, variance)"),
        )
    )


def effective_sample_size(series: Series) -> DataFrame:
    """Return the length ``n`` and effective sample size ``ess`` of each series.

    The estimate uses the spectral density at zero of the autoregressive model with the lowest AIC,
    whose order is ``ar_order``. A series that is linear or has fewer than three values gets an
    ``ess`` of 0 and a null order.
    """
    fit_udf = arrow_udf(_fit_autoregression, "ar_order int, ess double")
    is_informative = (
        f"n >= 3 AND residual_squares >= (n - 1) * {_LINEARITY_TOLERANCE**2}"
    )
    return (
        _autocovariances(series)
        .select(
            *series.by,
            "n",
            fit_udf("n", expr(f"if({is_informative}, covariances, array())")).alias(
                "fit"
            ),
        )
        .select(*series.by, "n", "fit.*")
    )


def _autocovariances(series: Series) -> DataFrame:
    """Compute ``n``, the ``covariances`` array and the ``residual_squares`` of a linear fit per series."""
    segment = struct("values", "stretch", "n", "mean", "first", "last", "lags")
    return (
        _split_into_segments(series)
        .select(
            *series.by,
            "n",
            posexplode_outer(arrow_udf(_sum_segments, "array<double>")(segment)),
        )
        .groupBy(*series.by, "n", "pos")
        .agg(*named(total="sum(col)"))
        .groupBy(*series.by, "n")
        .agg(*named(sums="sort_array(collect_list(struct(pos, total))).total"))
        .select(
            *series.by,
            "n",
            *named(
                covariances="slice(sums, 4, size(sums))",
                residual_squares="sums[0] - sums[1] * sums[1] - sums[2] * sums[2]",
            ),
        )
    )


def _split_into_segments(series: Series) -> DataFrame:
    """Slice the series' blocks into one row per segment, whose ``values`` include the trailing overlap.

    Only slices of multi-block series need to be shuffled.
    """
    segment_ids = f"""sequence(
        greatest(start - lags, 0) div {_SEGMENT_LENGTH}, (start + size(values) - 1) div {_SEGMENT_LENGTH})"""
    slice_expr = f"slice(values, int(greatest(skip, 0)) + 1, int({_SEGMENT_LENGTH} + lags + least(skip, 0)))"
    keys = [*series.by, "n", "first", "last", "lags", "stretch"]
    slices_df = (
        series.placed()
        .select("*", *named(lags="int(least(n - 1, floor(10 * log10(n))))"))
        .select("*", *named(stretch=f"explode({segment_ids})"))
        .select("*", *named(skip=f"stretch * {_SEGMENT_LENGTH} - start"))
    )
    merged_df = (
        slices_df.where("NOT whole")
        .groupBy(*keys)
        .agg(
            *named(
                mean="max(mean)",
                values=f"flatten(sort_array(collect_list(struct(start, {slice_expr} AS piece))).piece)",
            )
        )
    )
    return (
        slices_df.where("whole")
        .select(*keys, "mean", *named(values=slice_expr))
        .unionByName(merged_df)
    )


def _sum_segments(stretches: pa.Array) -> pa.Array:
    """Return three sums for the linearity test per segment, followed by its partial autocovariances.

    The line is fitted after subtracting the chord between the series' endpoints. This leaves the
    residuals unchanged, but avoids losing them to rounding error when the trend is steep.
    """
    field_names = ("stretch", "n", "mean", "first", "last", "lags")
    metadata = zip(*(stretches.field(name).to_pylist() for name in field_names))
    results = []
    for values, (segment_id, n, mean, first, last, lags) in zip(
        stretches.field("values"), metadata
    ):
        x = values.values.to_numpy()
        segment = x[:_SEGMENT_LENGTH]
        time = segment_id * _SEGMENT_LENGTH + np.arange(len(segment))
        detrended = segment - first - (last - first) * time / max(n - 1, 1)
        unit_trend = (time - (n - 1) / 2) / np.sqrt(max(n * (n * n - 1), 1) / 12)
        linearity_sums = (
            detrended @ detrended,
            detrended.sum() / np.sqrt(n),
            detrended @ unit_trend,
        )
        padded = np.append(x - mean, np.zeros(len(segment) + lags - len(x)))
        results.append(
            np.append(linearity_sums, np.correlate(padded, segment - mean) / n)
        )
    return pa.array(results, pa.list_(pa.float64()))


def _fit_autoregression(lengths: pa.Array, covariances: pa.Array) -> pa.Array:
    """Run the Levinson-Durbin recursion on a batch of series; those without covariances get no fit."""
    n = lengths.to_numpy()
    lag_counts = covariances.value_lengths().to_numpy()
    acov = np.zeros((len(n), lag_counts.max(initial=1)))
    acov[np.arange(acov.shape[1]) < lag_counts[:, None]] = (
        covariances.flatten().to_numpy()
    )
    acf = acov / np.where(lag_counts > 0, acov[:, 0], 1)[:, None]

    phi = np.zeros((len(n), 0))
    variance = np.ones(len(n))
    order = np.zeros(len(n), dtype=np.int32)
    best_aic = np.zeros(len(n))
    ess = n * (lag_counts > 0) * 1.0
    for p in range(1, acov.shape[1]):
        pacf = (acf[:, p] - (phi * acf[:, p - 1 : 0 : -1]).sum(axis=1)) / variance
        pacf = np.where((p < lag_counts) & (np.abs(pacf) < 1), pacf, 0)[:, None]
        phi = np.hstack([phi - pacf * phi[:, ::-1], pacf])
        variance = variance * (1 - pacf[:, 0] ** 2)
        aic = n * np.log(variance) + 2 * p
        improved = aic < best_aic
        order[improved], best_aic[improved] = p, aic[improved]
        candidate_ess = (
            n
            / np.maximum(n - 1, 1)
            * (n - p - 1)
            * (1 - phi.sum(axis=1)) ** 2
            / variance
        )
        ess[improved] = candidate_ess[improved]
    return pa.StructArray.from_arrays(
        [pa.array(order, mask=lag_counts == 0), ess], ["ar_order", "ess"]
    )

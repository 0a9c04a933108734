"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.draws`."""

from moodatlas.plans.draws import COMPARISON_BREAKS
from moodatlas.plans.inputs_sql import FINITE_DRAWS, density_sql, hdi_sql

_PARAMETER = "fit_id, param"
_SERIES = "fit_id, param, chain"

DRAW_TRACE = f"""
    SELECT fit_id, chain, iter, row_number() OVER (PARTITION BY fit_id, chain ORDER BY iter) AS draw_no,
        value
    FROM ({FINITE_DRAWS}) WHERE param = 'mu'"""

DRAWS_WIDE = """
    SELECT fit_id, chain, iter, row_number() OVER (PARTITION BY fit_id ORDER BY chain, iter) AS row_no,
        max(value) FILTER (param = 'mu' AND isfinite(value)) AS mu,
        max(value) FILTER (param = 'sigma' AND isfinite(value)) AS sigma,
        max(value) FILTER (param = 'lp__' AND isfinite(value)) AS lp
    FROM draws GROUP BY fit_id, chain, iter"""

DRAWS_LONG = f"SELECT {_SERIES}, iter, value FROM ({FINITE_DRAWS}) WHERE param IN ('mu', 'sigma', 'lp__')"

CHAIN_AUTOCORRELATION = f"""
    WITH centred AS (
        SELECT {_SERIES}, row_number() OVER (series ORDER BY iter) AS t, count(*) OVER series AS n,
            if(min(value) OVER series = max(value) OVER series, 0, value - avg(value) OVER series) AS d
        FROM ({FINITE_DRAWS}) WINDOW series AS (PARTITION BY {_SERIES})),
    lagged AS (SELECT *, unnest(range(floor(10 * log10(n))::INT + 1))::INT AS lag FROM centred)
    SELECT *,
        autocovariance / nullif(first(autocovariance) OVER (PARTITION BY {_SERIES} ORDER BY lag), 0) AS acf
    FROM (
        SELECT {_SERIES}, lag, sum(a.d * b.d / a.n) AS autocovariance
        FROM (SELECT * REPLACE (t + lag AS t) FROM lagged) a JOIN centred b USING ({_SERIES}, t)
        GROUP BY ALL)"""

CHAIN_DENSITY = f"""
    SELECT {_SERIES}, point, x, density, hdi_low, hdi_high
    FROM ({density_sql(FINITE_DRAWS, _SERIES)})
    JOIN ({hdi_sql(FINITE_DRAWS, _SERIES, 0.95)}) USING ({_SERIES})"""

POSTERIOR_SMOOTH_CURVE = f"""
    SELECT {_PARAMETER}, point, bandwidth, x, density, hdi_low, hdi_high
    FROM ({density_sql(FINITE_DRAWS, _PARAMETER, adjust=2)})
    JOIN ({hdi_sql(FINITE_DRAWS, _PARAMETER, 0.95)}) USING ({_PARAMETER})"""

POSTERIOR_HISTOGRAM_BREAKS = f"""
    WITH bins AS (
        SELECT generate_subscripts(breaks[2:], 1)::INT AS bin, unnest(breaks[:-2]) AS bin_low,
            unnest(breaks[2:]) AS bin_high
        FROM (SELECT {list(COMPARISON_BREAKS)}::DOUBLE[] AS breaks))
    SELECT {_PARAMETER}, bin, bin_low, bin_high,
        count(*) FILTER (if(bin = 1, value >= bin_low - 1e-8, value > bin_low + 1e-8)
            AND value <= bin_high + 1e-8) AS n,
        count(*) FILTER (abs(value) > 1 + 1e-8) AS n_outside,
        if(n_outside = 0, n / (count(*) * (bin_high - bin_low)), NULL) AS density
    FROM ({FINITE_DRAWS}), bins GROUP BY {_PARAMETER}, bin, bin_low, bin_high"""

_EXTENTS = f"""
    SELECT {_PARAMETER}, count(*) AS total, min(value) AS low, max(value) AS high
    FROM ({FINITE_DRAWS}) GROUP BY ALL"""


def _histogram_sql(breaks_query: str) -> str:
    """Return SQL that counts each parameter's draws in the bins defined by its ``breaks``."""
    return f"""
        WITH layouts AS (
            SELECT * REPLACE (if(low = high, [low - 1e-6, low + 1e-6], breaks) AS breaks),
                coalesce(1e-7 * step, 0) AS fuzz
            FROM ({breaks_query})),
        bins AS (
            SELECT {_PARAMETER}, fuzz, generate_subscripts(breaks[2:], 1)::INT AS bin,
                unnest(breaks[:-2]) AS bin_low, unnest(breaks[2:]) AS bin_high
            FROM layouts)
        SELECT {_PARAMETER}, bin, bin_low, bin_high,
            count(*) FILTER ((value > bin_low + fuzz OR bin = 1) AND value <= bin_high + fuzz) AS n,
            n / (count(*) * (bin_high - bin_low)) AS density
        FROM bins JOIN ({FINITE_DRAWS}) USING ({_PARAMETER})
        GROUP BY {_PARAMETER}, bin, bin_low, bin_high"""


POSTERIOR_HISTOGRAM = _histogram_sql(
    f"""
    SELECT *, list_append([low + j * step FOR j IN range(ceil((high - low) / step)::BIGINT + 1)
        IF high - (low + j * step) > 1e-7 * step], high) AS breaks
    FROM (
        SELECT *, coalesce(nullif(hdi_high - hdi_low, 0), nullif(high - low, 0)) / 18 AS step
        FROM ({_EXTENTS}) JOIN ({hdi_sql(FINITE_DRAWS, _PARAMETER, 0.95)}) USING ({_PARAMETER}))"""
)

DRAW_HISTOGRAM_STURGES = _histogram_sql(f"""
    SELECT *, [j * step FOR j IN generate_series(
        floor(low / step + 1e-7)::BIGINT, ceil(high / step - 1e-7)::BIGINT)] AS breaks
    FROM (
        SELECT *, nullif(high - low, 0) / ceil(log2(total) + 1) AS rough,
            pow(10, floor(log10(rough))) AS unit, rough / unit AS f,
            unit * CASE WHEN f <= 1.4 THEN 1 WHEN f <= 2.8 THEN 2 WHEN f <= 7 THEN 5 ELSE 10 END AS step
        FROM ({_EXTENTS}))""")

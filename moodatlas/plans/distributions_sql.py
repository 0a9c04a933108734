"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.distributions`."""

from moodatlas.plans.inputs_sql import SCORE_MOMENTS, VALID_SCORES, density_sql, hdi_sql

_VALUES = f"SELECT state, score AS value FROM ({VALID_SCORES})"

SCORE_PROFILE = """
    SELECT count(*) AS n_rows, count(DISTINCT upper(state)) AS n_states,
        count(*) - count(state) AS null_states, count(*) - count(x) AS n_missing, min(x) AS min_score,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_score
    FROM (SELECT state, if(isfinite(score), score, NULL) AS x FROM scores)"""

STATES_WITH_MISSING_SCORES = """
    SELECT upper(state) AS state, count(*) AS n, count(*) - count(score) AS n_null,
        count(*) FILTER (NOT isfinite(score)) AS n_not_finite,
        (n_null + n_not_finite) / n AS missing_share
    FROM scores GROUP BY 1 HAVING missing_share > 0"""

STATE_LABEL_CHECK = """
    WITH seen AS (
        SELECT upper(state) AS name, count(*) AS n, count(DISTINCT state) AS spellings
        FROM scores WHERE state IS NOT NULL GROUP BY 1)
    SELECT name AS state, code,
        CASE WHEN n IS NULL THEN 'absent' WHEN code IS NULL THEN 'unknown' ELSE 'known' END AS status,
        coalesce(n, 0) AS n, coalesce(spellings, 0) AS spellings
    FROM seen FULL JOIN (SELECT upper(state) AS name, code FROM state_codes) USING (name)"""

ENCODE_STATE_LEVELS = """
    SELECT score_id, name AS state,
        if(name IS NULL, NULL, dense_rank() OVER (ORDER BY name NULLS LAST))::INT AS state_level
    FROM (SELECT score_id, upper(state) AS name FROM scores)"""

STATE_MOMENTS = SCORE_MOMENTS

STATE_QUARTILES = f"""
    SELECT state, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
        quantile_cont(score, 0.75) AS q3
    FROM ({VALID_SCORES}) GROUP BY state"""

STATE_ROPE_SHARES = f"""
    SELECT state, count(*) AS n, avg((score > 0)::INT) AS p_gt_comp, avg((score <= 0)::INT) AS p_le_comp,
        avg((score <= -0.05)::INT) AS p_lt_rope, avg((abs(score) < 0.05)::INT) AS p_in_rope,
        avg((score >= 0.05)::INT) AS p_gt_rope
    FROM ({VALID_SCORES}) GROUP BY state"""

STATE_SCORE_HDI = f"""
    ({hdi_sql(_VALUES, "state", 0.5)}) UNION ALL ({hdi_sql(_VALUES, "state", 0.95)})"""

STATE_SCORE_HISTOGRAM = f"""
    SELECT state, bin::INT AS bin, (bin - 11) / 10 AS bin_low, (bin - 10) / 10 AS bin_high,
        count(*) FILTER ((score > (bin - 11) / 10 + 1e-8 OR bin = 1)
            AND score <= (bin - 10) / 10 + 1e-8) AS n,
        n / (0.1::DOUBLE * count(*)) AS density
    FROM ({VALID_SCORES}), range(1, 21) AS bins(bin) WHERE abs(score) <= 1 GROUP BY state, bin"""

STATE_DENSITY_CURVE = density_sql(_VALUES, "state", adjust=2)

STATE_DENSITY_MODE = f"""
    WITH near_peak AS (
        SELECT * FROM ({density_sql(_VALUES, "state")})
        QUALIFY density >= (1 - 1e-9) * max(density) OVER (PARTITION BY state))
    SELECT state, n, any_value(bandwidth) AS bandwidth, min(x) AS mode, arg_min(density, x) AS peak_density
    FROM ({SCORE_MOMENTS}) LEFT JOIN near_peak USING (state) GROUP BY state, n"""

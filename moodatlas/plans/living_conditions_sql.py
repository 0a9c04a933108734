"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.living_conditions`."""

from moodatlas.plans.inputs_sql import VALID_SCORES
from moodatlas.sources.tables import FACTORS

FINITE_FACTORS = ", ".join(
    f"if(isfinite({factor}::DOUBLE), {factor}, NULL) AS {factor}" for factor in FACTORS
)

_UNPIVOT_FACTORS = (
    f"unnest({list(FACTORS)}) AS factor, unnest([{', '.join(FACTORS)}]::DOUBLE[]) AS x"
)
_AREA_FACTORS_LONG = f"SELECT area_id, {_UNPIVOT_FACTORS} FROM (SELECT area_id, {FINITE_FACTORS} FROM area_factors)"
_SCORES_WITH_FACTORS = f"""
    SELECT s.state, code, score, {FINITE_FACTORS} FROM ({VALID_SCORES}) s
    JOIN state_codes c ON upper(c.state) = s.state JOIN state_factors USING (code)"""

STATE_FACTOR_TABLE = f"""
    SELECT state, code, count(*) AS n, avg(score) AS avg_sent, {", ".join(FACTORS)}
    FROM ({_SCORES_WITH_FACTORS}) GROUP BY ALL"""

SCORE_FACTOR_CORRELATION = f"""
    SELECT factor, count(x) AS n, count(DISTINCT state) FILTER (x IS NOT NULL)::INT AS states,
        nullif(corr(score, x), 'nan') AS r
    FROM (SELECT state, score, {_UNPIVOT_FACTORS} FROM ({_SCORES_WITH_FACTORS})) GROUP BY factor"""

AREA_FACTOR_PROFILE = f"""
    SELECT factor, count(x) AS n, count(*) - count(x) AS n_missing, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM ({_AREA_FACTORS_LONG}) GROUP BY factor"""

AREA_CORRELATION_MATRIX = f"""
    WITH complete AS (
        SELECT * FROM ({_AREA_FACTORS_LONG}) QUALIFY count(x) OVER (PARTITION BY area_id) = {len(FACTORS)})
    SELECT a.factor AS var_a, b.factor AS var_b, count(*) AS n, nullif(corr(a.x, b.x), 'nan') AS r
    FROM complete a JOIN complete b USING (area_id) GROUP BY ALL"""

AREA_QUANTILE_CLASSES = """
    SELECT area_id, value, if(value IS NULL, NULL,
        1 + 9 * (rank() OVER (ORDER BY value NULLS LAST) - 1) // count(value) OVER ())::INT AS map_class
    FROM (SELECT area_id, if(isfinite(cost_of_life), cost_of_life, NULL) AS value FROM area_factors)"""

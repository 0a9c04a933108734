"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.comparisons`."""

from moodatlas.plans.inputs_sql import VALID_SCORES


def chi_squared_tail(statistic: str, df: str) -> str:
    """Build SQL for the upper tail, integrating the chi density from ``sqrt(statistic)`` by Simpson's rule."""
    t = f"(sqrt({statistic}) + i / 1000)"
    density = f"exp(({df} - 1) * ln({t} + 1e-300) - {t} ^ 2 / 2 - ({df} / 2 - 1) * ln(2) - lgamma({df} / 2))"
    return f"list_sum([if(i = 0, 1, 2 + 2 * (i % 2)) * {density} FOR i IN range(40000)]) / 3000"


def midranks_sql(scores: str) -> str:
    """Build SQL that adds each score's tie count and average rank within its ``batch``."""
    return f"""
        SELECT *, count(*) OVER (PARTITION BY batch, score) AS ties,
            rank() OVER (PARTITION BY batch ORDER BY score) + (ties - 1) / 2 AS midrank,
            count(*) OVER (PARTITION BY batch)::DOUBLE AS total
        FROM ({scores})"""


def mean_ranks_sql(scores: str) -> str:
    """Build SQL for each state's row count, mean rank and contribution to the tie correction."""
    return f"""
        SELECT batch, state, total, count(*) AS size, avg(midrank) AS mean_rank,
            sum(ties::DOUBLE * ties - 1) AS tied
        FROM ({midranks_sql(scores)}) GROUP BY ALL"""


def rank_test_sql(scores: str) -> str:
    """Build SQL for the Kruskal-Wallis test per ``batch``, using the textbook formula."""
    return f"""
        SELECT * EXCLUDE (tail), if(tail < 1e-300, 0, tail) AS p_value
        FROM (SELECT *, {chi_squared_tail("statistic", "nullif(df, 0)")} AS tail FROM (
            SELECT batch, total::BIGINT AS n, count(*)::INT AS states,
                if(count(*) > 1, 12 / (total * (total + 1)) * sum(size * (mean_rank - (total + 1) / 2) ^ 2)
                    / nullif(1 - sum(tied) / (total ^ 3 - total), 0), NULL) AS statistic,
                states - 1 AS df
            FROM ({mean_ranks_sql(scores)}) GROUP BY batch, total))"""


def pairwise_rank_test_sql(scores: str) -> str:
    """Build SQL to test all state pairs; the normal quantile uses Newton's method on the chi-squared tail."""
    return f"""
        WITH RECURSIVE ranks AS MATERIALIZED ({mean_ranks_sql(scores)}),
        newton(step, z, two_sided) AS (
            SELECT 0, 1::DOUBLE, 0.1::DOUBLE / greatest(count(*) * (count(*) - 1), 2) FROM ranks
            UNION ALL
            SELECT step + 1,
                z + ({chi_squared_tail("z * z", "1")} - two_sided) * exp(z * z / 2) * sqrt(pi() / 2),
                two_sided
            FROM newton WHERE step < 30)
        SELECT a.state AS state_a, b.state AS state_b, a.mean_rank AS mean_rank_a,
            b.mean_rank AS mean_rank_b, abs(a.mean_rank - b.mean_rank) AS obs_dif,
            z * sqrt(a.total * (a.total + 1) / 12 * (1 / a.size + 1 / b.size)) AS critical_dif,
            obs_dif > critical_dif AS differs
        FROM ranks a JOIN ranks b ON a.state < b.state JOIN newton ON step = 30"""


_POOLED_SCORES = f"SELECT *, 0 AS batch FROM ({VALID_SCORES})"

SCORE_MIDRANKS = (
    f"SELECT score_id, state, ties, midrank FROM ({midranks_sql(_POOLED_SCORES)})"
)

KRUSKAL_WALLIS = f"SELECT * EXCLUDE (batch) FROM ({rank_test_sql(_POOLED_SCORES)})"

KRUSKAL_PAIRWISE = pairwise_rank_test_sql(_POOLED_SCORES)

"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.mood`."""

from moodatlas.plans.comparisons_sql import rank_test_sql
from moodatlas.plans.inputs_sql import (
    DOMESTIC_POSTS,
    GEOTAGGED_POSTS,
    RINGS,
    SCORED_POSTS,
    rank_by_mean_sql,
    with_outline,
    with_plain_score,
    with_score,
    with_state_outline,
)

POLARITY_RULES = f"SELECT post_id, assessments, score FROM ({with_score('FROM posts')})"

POLARITY_PLAIN = f"""
    SELECT post_id, words, known_words, plain_score AS score FROM ({with_plain_score("FROM posts")})"""

LEXICON_COVERAGE = f"""
    SELECT lang, count(*) AS n_posts, sum(p.words)::BIGINT AS words,
        sum(p.known_words)::BIGINT AS known_words, count(*) FILTER (p.known_words = 0) AS posts_unknown,
        sum(p.known_words) / nullif(sum(p.words), 0) AS coverage
    FROM ({with_plain_score("FROM posts WHERE text != ''")}) p GROUP BY lang"""

POST_STATE_SCORES = (
    f"SELECT post_id, user_id, created_at, place_id, state, score FROM ({SCORED_POSTS})"
)

HAPPIEST_PLACES = f"""
    SELECT state, {rank_by_mean_sql("avg(score)", "place_id", "PARTITION BY state")} AS place_rank,
        place_id, place_name, count(*) AS n, avg(score) AS avg_sent
    FROM ({SCORED_POSTS}) GROUP BY state, place_id, place_name HAVING n >= 5 QUALIFY place_rank <= 3"""

CUSTOM_SCORER_RANKING = f"""
    SELECT state, count(*) AS n, count(*) FILTER (smiles != frowns) AS n_nonzero,
        avg((smiles - frowns) / greatest(smiles + frowns, 1)) AS avg_sent
    FROM (SELECT state, len(split(text, ':)')) - 1 AS smiles, len(split(text, ':(')) - 1 AS frowns
        FROM ({DOMESTIC_POSTS}))
    GROUP BY state"""

STATE_WORD_DRIVERS = rf"""
    WITH uses AS (
        SELECT state, unnest(regexp_extract_all(lower(text), '\pL+')) AS word FROM ({DOMESTIC_POSTS})),
    contributions AS (
        SELECT state, if(polarity > 0, 'positive', 'negative') AS side, word,
            count(*) AS occurrences, count(*) * polarity AS contribution
        FROM uses JOIN lexicon USING (word) WHERE polarity != 0 GROUP BY state, word, polarity)
    SELECT state, side,
        row_number() OVER (PARTITION BY state, side ORDER BY abs(contribution) DESC, word)::INT AS word_rank,
        word, occurrences, contribution
    FROM contributions QUALIFY word_rank <= 5"""

SCORER_SENSITIVITY = f"""
    SELECT *, {rank_by_mean_sql("avg_rules")} AS rank_rules, {rank_by_mean_sql("avg_plain")} AS rank_plain,
        {rank_by_mean_sql("avg_assessed")} AS rank_assessed
    FROM (
        SELECT state, count(*) AS n, count(*) FILTER (assessments > 0) AS n_assessed,
            avg(score) AS avg_rules, avg(plain_score) AS avg_plain,
            avg(score) FILTER (assessments > 0) AS avg_assessed
        FROM ({with_plain_score(SCORED_POSTS)}) GROUP BY state)"""

AUTHOR_WEIGHTED_RANKING = f"""
    SELECT *, {rank_by_mean_sql("author_avg")} AS author_rank
    FROM (
        SELECT state, count(*) AS n, count(DISTINCT user_id) AS authors, avg(score) AS avg_sent,
            sum(score / written) / authors AS author_avg, max(written) / n AS top_author_share
        FROM (SELECT *, count(*) OVER (PARTITION BY state, user_id) AS written FROM ({SCORED_POSTS}))
        GROUP BY state)"""

EXTREME_POSTS = f"""
    SELECT state, best.post_id AS best_post_id, best.score AS best_score, best.text AS best_text,
        worst.post_id AS worst_post_id, worst.score AS worst_score, worst.text AS worst_text
    FROM (
        SELECT state, first(p ORDER BY round(score, 9) DESC, post_id, received_at) AS best,
            first(p ORDER BY round(score, 9), post_id, received_at) AS worst
        FROM ({SCORED_POSTS}) p GROUP BY state)"""

_DAILY_SCORES = f"""
    SELECT make_timestamp(epoch_us(created_at))::DATE AS batch, state, round(score, 9) + 0 AS score
    FROM ({SCORED_POSTS})"""

DAILY_STATE_DIFFERENCE = f"""
    SELECT batch AS post_date, n, states, statistic, p_value FROM ({rank_test_sql(_DAILY_SCORES)})"""

POLYGON_STATE_RANKING = f"""
    WITH moods AS (
        SELECT feature_id, upper(name_1) AS state, varname_1, count(*) AS n, avg(score) AS avg_sent
        FROM ({with_score(with_state_outline(GEOTAGGED_POSTS))})
        WHERE feature_id IS NOT NULL GROUP BY ALL)
    SELECT feature_id, state, [a FOR a IN split(varname_1, '|') IF a IN codes][1] AS code, n, avg_sent,
        {rank_by_mean_sql("avg_sent", "state, feature_id")} AS happy_rank
    FROM moods, (SELECT list(code) AS codes FROM state_codes)"""

COUNTY_SENTIMENT_MAP = f"""
    WITH moods AS (
        SELECT feature_id, count(*) AS n, avg(score) AS avg_sent,
            (1 + 9 * (rank() OVER (ORDER BY round(avg_sent, 9)) - 1) // count(*) OVER ())::INT AS map_class
        FROM ({with_score(with_outline(GEOTAGGED_POSTS, 2, "feature_id"))})
        WHERE feature_id IS NOT NULL GROUP BY feature_id)
    SELECT feature_id, name_1, name_2, coalesce(n, 0) AS n, avg_sent, map_class
    FROM boundaries LEFT JOIN moods USING (feature_id) WHERE adm_level = 2"""

GEOGRAPHIC_INFLUENCE = f"""
    WITH shaded AS MATERIALIZED ({COUNTY_SENTIMENT_MAP}),
    corners AS (SELECT feature_id, unnest(ring) AS vertex FROM ({RINGS}) WHERE adm_level = 2),
    pairs AS (
        SELECT DISTINCT a.feature_id, b.feature_id AS other
        FROM corners a JOIN corners b USING (vertex) WHERE a.feature_id != b.feature_id),
    around AS (
        SELECT own.feature_id, own.n, own.avg_sent, count(other)::INT AS neighbours,
            count(near.avg_sent)::INT AS scored_neighbours, avg(near.avg_sent) AS neighbour_avg
        FROM shaded own LEFT JOIN pairs ON own.feature_id = pairs.feature_id
        LEFT JOIN shaded near ON near.feature_id = other GROUP BY 1, 2, 3),
    spread AS (SELECT avg(avg_sent) AS m, var_pop(avg_sent) AS v FROM around WHERE scored_neighbours > 0),
    judged AS (
        SELECT around.*, if(v < 1e-18, NULL, (avg_sent - m) * (neighbour_avg - m) / v) AS local_i
        FROM around, spread)
    SELECT *, avg(local_i) OVER () AS moran_i FROM judged"""

HOME_AND_AWAY = f"""
    WITH stays AS MATERIALIZED (
        SELECT user_id, state, count(*) AS posts, avg(score) AS mean,
            count(DISTINCT make_timestamp(epoch_us(created_at))::DATE) AS days
        FROM ({SCORED_POSTS}) GROUP BY ALL),
    homes AS (FROM stays QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY days DESC, posts DESC, state) = 1)
    SELECT home.state AS home_state, stay.state, sum(stay.posts)::BIGINT AS n, count(*) AS authors,
        sum(stay.posts * stay.mean) / sum(stay.posts) AS avg_sent,
        avg(stay.mean - home.mean) FILTER (stay.state != home.state) AS mood_shift,
        stddev_samp(stay.mean - home.mean) FILTER (stay.state != home.state) / sqrt(count(*)) AS shift_se
    FROM stays stay JOIN homes home USING (user_id) GROUP BY home.state, stay.state"""

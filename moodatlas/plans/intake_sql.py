"""DuckDB SQL for the analyses in :mod:`moodatlas.plans.intake`."""

from moodatlas.plans.inputs_sql import with_nearest_place

PARSE_POST_LINES = r"""
    WITH documents AS (SELECT *, if(json_valid(line), line, 'null')::JSON AS post FROM post_lines),
    fields AS (
        SELECT *, ['BIGINT', 'UBIGINT', 'DOUBLE'] AS numbers,
            if(json_type(post, '$.id') IN numbers[:2], try_cast(post ->> '$.id' AS BIGINT), NULL) AS id,
            if(json_type(post, '$.text') = 'VARCHAR', post ->> '$.text', '') AS body,
            if(json_type(post, '$.coordinates.coordinates[0]') IN numbers,
                try_cast(post ->> '$.coordinates.coordinates[0]' AS DOUBLE), NULL) AS x,
            if(json_type(post, '$.coordinates.coordinates[1]') IN numbers,
                try_cast(post ->> '$.coordinates.coordinates[1]' AS DOUBLE), NULL) AS y
        FROM documents)
    SELECT line_id,
        CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN json_type(post) != 'OBJECT' THEN 'malformed'
            WHEN body = '' THEN 'no_text'
            WHEN coalesce(json_type(post, '$.coordinates'), 'NULL') = 'NULL' THEN 'no_location'
            WHEN x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90 THEN 'ok'
            ELSE 'bad_location' END AS status,
        if(status = 'ok', id, NULL) AS post_id, if(status = 'ok', body, NULL) AS text,
        if(status = 'ok', y, NULL) AS lat, if(status = 'ok', x, NULL) AS lon
    FROM fields"""

USABLE_POST_LINES = f"SELECT * FROM ({PARSE_POST_LINES}) WHERE status = 'ok'"

PARSE_SCORE_LINES = r"""
    WITH parts AS (
        SELECT *, nullif(upper(trim(regexp_extract(line, '^(.*),', 1), ' ')), '') AS state,
            try_cast(regexp_extract(line, ', *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
                AS number
        FROM score_lines)
    SELECT line_id,
        CASE WHEN line NOT LIKE '%,%' THEN 'no_comma' WHEN state IS NULL THEN 'no_state'
            WHEN isfinite(number) THEN 'ok' ELSE 'no_score' END AS status,
        state, if(isfinite(number), number, NULL) AS score
    FROM parts"""

POST_LINE_FUNNEL = f"""
    WITH outcomes AS (
        SELECT status AS outcome FROM ({PARSE_POST_LINES}) WHERE status != 'ok'
        UNION ALL
        SELECT CASE WHEN cc != 'US' THEN 'abroad' WHEN admin1 IS NULL THEN 'no_state' ELSE 'scored' END
        FROM ({with_nearest_place(USABLE_POST_LINES)})),
    stages AS (
        SELECT unnest(['blank', 'malformed', 'no_text', 'no_location', 'bad_location', 'abroad',
            'no_state', 'scored']) AS outcome, unnest(range(1, 9))::INT AS stage)
    SELECT outcome, stage, count(outcomes.outcome) AS n, n / sum(n) OVER () AS share
    FROM stages LEFT JOIN outcomes USING (outcome) GROUP BY outcome, stage"""

STATE_SCORE_STORE = """
    SELECT score_id, upper(state) AS state, if(isfinite(score), score, NULL) AS score
    FROM scores WHERE upper(state) IN ('NEW TARVESSA', 'SOUTH ORVANE')"""

SCORES_CSV_EXPORT = """
    SELECT nullif(state, '') AS state, if(isfinite(score), score, NULL) AS score FROM scores"""

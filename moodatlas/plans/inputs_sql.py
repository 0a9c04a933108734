"""DuckDB SQL for the inputs shared by several analyses, favouring simplicity over performance."""

VALID_SCORES = """
    SELECT score_id, upper(state) AS state, score + 0 AS score FROM scores
    WHERE state IS NOT NULL AND isfinite(score)"""

FINITE_DRAWS = "SELECT * FROM draws WHERE isfinite(value)"

POSITIONED_POSTS = """
    SELECT * EXCLUDE (coordinates), coordinates.coordinates[1] AS lon, coordinates.coordinates[2] AS lat
    FROM posts WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"""

GEOTAGGED_POSTS = f"SELECT * FROM ({POSITIONED_POSTS}) WHERE text != ''"


def moments_sql(scores_query: str) -> str:
    """Return SQL for the count, mean, standard deviation and range of each state's scores."""
    return f"""
        SELECT state, count(*) AS n, avg(score) AS mean,
            if(count(*) > 1 AND min(score) = max(score), 0, stddev_samp(score)) AS sd,
            min(score) AS min_score, max(score) AS max_score
        FROM ({scores_query}) GROUP BY state"""


def rank_by_mean_sql(
    mean_expr: str, tiebreakers: str = "state", partition_clause: str = ""
) -> str:
    """Return a window expression that ranks rows by descending mean."""
    return f"row_number() OVER ({partition_clause} ORDER BY round({mean_expr}, 9) DESC NULLS LAST, {tiebreakers})::INT"


def with_nearest_place(points_query: str) -> str:
    """Return SQL that joins each point to its nearest place using a brute-force search."""
    squared_distance = (
        "(s.lat - p.lat) * (s.lat - p.lat) + (s.lon - p.lon) * (s.lon - p.lon)"
    )
    return f"""
        WITH points AS MATERIALIZED ({points_query}),
        shortest AS (
            SELECT s.lat, s.lon, min({squared_distance}) AS d2
            FROM (SELECT DISTINCT lat, lon FROM points) s, places p GROUP BY ALL),
        winners AS (
            SELECT s.lat, s.lon, s.d2, min(place_id) AS place_id
            FROM shortest s, places p WHERE {squared_distance} = s.d2 GROUP BY ALL)
        SELECT points.*, d2, p.* EXCLUDE (lat, lon)
        FROM points JOIN winners USING (lat, lon) JOIN places p USING (place_id)"""


def filter_to_states(points_query: str) -> str:
    """Return SQL that keeps the points whose nearest place is in a US state."""
    return f"""
        SELECT *, upper(admin1) AS state FROM ({with_nearest_place(points_query)})
        WHERE cc = 'US' AND admin1 IS NOT NULL"""


def with_score(posts_query: str) -> str:
    """Return SQL that adds each post's assessment count and score, using window functions over its tokens."""
    negations = "('no', 'not', 'never', 'n''t')"
    return rf"""
        WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({posts_query})),
        letters AS (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '\pL')) AS letter FROM texts),
        token_pattern AS (
            SELECT concat_ws('|', 'n''t', string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC),
                (SELECT '[' || string_agg(letter, '') || ']+' FROM letters), '!') AS regex
            FROM lexicon WHERE regexp_matches(word, '\PL')),
        token_lists AS MATERIALIZED (
            SELECT row_id, regexp_extract_all(replace(lower(text), 'n''t', ' n''t'), regex) AS found
            FROM texts, token_pattern),
        tokens AS (
            SELECT row_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
            FROM token_lists),
        in_context AS (
            SELECT *, polarity IS NOT NULL
                    AND NOT (is_modifier AND lead(polarity) OVER w IS NOT NULL) AS assessed,
                lag(if(is_modifier, intensity, NULL)) OVER w AS modifier,
                lag(word) OVER w IN {negations}
                    OR lag(is_modifier) OVER w AND lag(word, 2) OVER w IN {negations} AS negated
            FROM tokens LEFT JOIN lexicon USING (word) WINDOW w AS (PARTITION BY row_id ORDER BY place)),
        numbered AS (
            SELECT *, sum(assessed::INT) OVER (PARTITION BY row_id ORDER BY place) AS assessment
            FROM in_context),
        assessed AS (
            SELECT row_id, any_value(if(negated, -0.5, 1)) FILTER (assessed) * greatest(-1, least(1,
                any_value(polarity * pow(coalesce(modifier, 1), if(negated, -1, 1))) FILTER (assessed)
                * pow(1.25, count(*) FILTER (word = '!' AND NOT assessed)))) AS result
            FROM numbered WHERE assessment > 0 GROUP BY row_id, assessment),
        totals AS (SELECT row_id, count(*) AS found, avg(result) AS mean FROM assessed GROUP BY ALL)
        SELECT texts.* EXCLUDE (row_id), coalesce(found, 0)::INT AS assessments,
            coalesce(mean, 0) AS score
        FROM texts LEFT JOIN totals USING (row_id)"""


def with_plain_score(posts_query: str) -> str:
    """Return SQL that adds each post's word count and the count and mean polarity of its lexicon matches."""
    return rf"""
        WITH worded AS MATERIALIZED (
            SELECT *, row_number() OVER () AS row_id,
                regexp_extract_all(lower(coalesce(text, '')), '\pL+') AS word_list
            FROM ({posts_query})),
        known AS (
            SELECT row_id, count(*) AS found, avg(polarity) AS mean
            FROM (SELECT row_id, unnest(word_list) AS word FROM worded) JOIN lexicon USING (word)
            GROUP BY ALL)
        SELECT worded.*, len(word_list)::INT AS words, coalesce(found, 0)::INT AS known_words,
            coalesce(mean, 0) AS plain_score
        FROM worded LEFT JOIN known USING (row_id)"""


RINGS = """
    WITH shapes AS (
        SELECT feature_id, adm_level, from_json(
            if((geojson ->> 'type') = 'Polygon', '[' || (geojson ->> 'coordinates') || ']',
                geojson ->> 'coordinates'), '[[[["DOUBLE"]]]]') AS polygons
        FROM boundaries WHERE geojson IS NOT NULL),
    parts AS (
        SELECT feature_id, adm_level, unnest(polygons) AS polygon,
            generate_subscripts(polygons, 1)::INT AS polygon_no
        FROM shapes)
    SELECT feature_id, adm_level, polygon_no, generate_subscripts(polygon, 1)::INT AS ring_no,
        unnest(polygon) AS ring
    FROM parts"""


def with_outline(points_query: str, admin_level: int, tiebreakers: str) -> str:
    """Return SQL that joins each point to its containing feature by ray casting against every edge."""
    return f"""
        WITH located AS MATERIALIZED ({points_query}),
        ends AS (SELECT feature_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
            FROM ({RINGS}) WHERE adm_level = {admin_level}),
        edges AS MATERIALIZED (SELECT feature_id, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends),
        inside AS (
            SELECT lat, lon, feature_id FROM (SELECT DISTINCT lat, lon FROM located)
            JOIN edges ON least(y1, y2) <= lat AND lat < greatest(y1, y2)
            WHERE lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
            GROUP BY ALL HAVING count(*) % 2 = 1),
        owners AS (
            SELECT lat, lon, feature_id, name_1, varname_1 FROM inside JOIN boundaries USING (feature_id)
            QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY {tiebreakers}) = 1)
        SELECT * FROM located LEFT JOIN owners USING (lat, lon)"""


def with_state_outline(points_query: str) -> str:
    """Return SQL that joins each point to the state whose polygon contains it."""
    return with_outline(points_query, 1, "name_1, feature_id")


def hdi_sql(values_query: str, group_keys: str, mass: float) -> str:
    """Return SQL for each group's highest density interval (HDI) of the ``value`` column."""
    return f"""
        WITH spans AS (
            SELECT {group_keys}, value AS low, n, place,
                lead(value, ceil({mass}::DOUBLE * n)::BIGINT)
                    OVER (PARTITION BY {group_keys} ORDER BY place) AS high
            FROM (SELECT *, count(*) OVER (PARTITION BY {group_keys}) AS n,
                row_number() OVER (PARTITION BY {group_keys} ORDER BY value) AS place FROM ({values_query})))
        SELECT {group_keys}, {mass}::DOUBLE AS mass, n, if(high IS NULL, NULL, low) AS hdi_low, high AS hdi_high
        FROM spans
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY high - low NULLS LAST, place) = 1"""


def density_sql(values_query: str, group_keys: str, adjust: float = 1) -> str:
    """Return SQL for each group's kernel density estimate of ``value``, summed directly at 512 grid points."""
    return f"""
        WITH spreads AS (
            SELECT {group_keys}, count(*) AS n, min(value) AS low, max(value) AS high,
                if(low = high, 0, stddev_samp(value)) AS sd,
                quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
            FROM ({values_query}) GROUP BY {group_keys} HAVING count(*) >= 2),
        grid AS (
            SELECT *, {adjust} * 0.9 * pow(n, -0.2) * coalesce(nullif(least(sd, iqr / 1.34), 0),
                    nullif(sd, 0), nullif(abs(low), 0), 1) AS bandwidth,
                low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 511 AS x
            FROM spreads, range(512) AS points(point))
        SELECT {group_keys}, point::INT AS point, bandwidth, x,
            avg(exp(-(x - value) * (x - value) / (2 * bandwidth * bandwidth)))
                / (bandwidth * sqrt(2 * pi())) AS density
        FROM grid JOIN ({values_query}) USING ({group_keys}) GROUP BY {group_keys}, point, bandwidth, x"""


SCORE_MOMENTS = moments_sql(VALID_SCORES)
MATCHED_POSTS = with_nearest_place(GEOTAGGED_POSTS)
DOMESTIC_POSTS = filter_to_states(GEOTAGGED_POSTS)
SCORED_POSTS = with_score(DOMESTIC_POSTS)

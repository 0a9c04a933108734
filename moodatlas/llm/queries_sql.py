"""Naive DuckDB SQL queries that serve as independent reference implementations of some corpus reports."""

from moodatlas.llm.words import lower_ascii

_LOWERED = lower_ascii("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

STRONGEST_COLLOCATIONS = rf"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
    totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    occurrences AS (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM pieces, range(1, 4) AS sizes(size)),
    counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 10),
    cuts AS (SELECT *, unnest(range(1, len(words))) AS k FROM counts),
    scored AS (
        SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r,
            (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
        FROM cuts c
        JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
        JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1),
    contained AS (SELECT lang, unnest([words[:-2], words[2:]]) AS words, f FROM counts),
    kept AS (
        SELECT s.*, array_to_string(s.words, ' ') AS phrase FROM scored s
        ANTI JOIN contained c ON c.lang = s.lang AND c.words = s.words AND 100 * c.f >= 50 * s.a)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000"""

BENCHMARK_OVERLAP = f"""
    WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents),
    windows AS MATERIALIZED (
        SELECT item_id, unnest([words[i : i + 9] FOR i IN range(1, greatest(2, len(words) - 8))]) AS words
        FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0),
    places AS (
        SELECT row_id, unnest(range(1, len(words) - size + 2)) AS first,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM texts, (SELECT DISTINCT len(words) AS size FROM windows)),
    hits AS (
        SELECT row_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
        FROM (SELECT row_id, item_id, unnest(range(first, first + len(words))) AS word
            FROM places JOIN windows USING (words))
        GROUP BY row_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (row_id)"""

"""Brute-force DuckDB SQL reference implementations of selected corpus queries, over the same tables."""

_WORD_LISTS_CTE = r"""
word_lists AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM word_lists
)"""

TEXT_STATISTICS_SQL = rf"""
WITH {_WORD_LISTS_CTE},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY ALL),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM word_lists
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

TRIGRAM_SCORES_SQL = f"""
WITH {_WORD_LISTS_CTE},
grams AS (
    SELECT doc_id, place, word, lag(word) OVER text AS second, lag(word, 2) OVER text AS first FROM words
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
counts AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
           count(*) OVER (PARTITION BY second, word) - count(*) OVER (PARTITION BY second, word, doc_id) AS c2,
           count(*) OVER (PARTITION BY first, second, word)
               - count(*) OVER (PARTITION BY first, second, word, doc_id) AS c3
    FROM grams
),
scored AS (
    SELECT doc_id,
           CASE WHEN place > 2 AND c3 > 0 THEN 3 WHEN place > 1 AND c2 > 0 THEN 2 WHEN c1 > 0 THEN 1 ELSE 0 END AS used,
           least(place, 3) - used AS backoffs,
           [1 / c0, c1 / c0, c2 / lag(c1) OVER text, c3 / lag(c2) OVER text][used + 1] AS ratio
    FROM counts WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(used) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
       coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    WHERE vec_id NOT IN (SELECT vec_id FROM links WHERE other < vec_id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""

"""DuckDB SQL equivalents of the corpus queries, limited to their model-independent columns."""

_LOWERCASED_SQL = """
SELECT doc_id, translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS text FROM documents
"""

_WORDS_SQL = rf"""
SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM ({_LOWERCASED_SQL})
"""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS digest
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, digest AS text_sha256
FROM digests WINDOW equal AS (PARTITION BY digest)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM ({_WORDS_SQL}) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links, min(member) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

LICENSE_NAME_POSITIONS = rf"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ({_LOWERCASED_SQL})
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'mit' AND lead(word) OVER ahead = 'license' THEN 'mit'
        WHEN word = 'apache' AND lead(word) OVER ahead = 'license' THEN 'apache'
        WHEN word = 'general' AND lead(word) OVER ahead = 'public'
            AND lead(word, 2) OVER ahead = 'license' THEN 'gpl'
    END AS label
    FROM numbered WINDOW ahead AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

# Requires a crc32(text) UDF, since DuckDB has no built-in equivalent.
UNIGRAM_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(words || ['']) AS token
    FROM ({_WORDS_SQL})
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
rates AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER fuller - source_size))
        / (sum(weight) OVER () - (sum(weight) OVER fuller - weight)) AS words_per_weight
    FROM sources WINDOW fuller AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(words_per_weight) FROM rates))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

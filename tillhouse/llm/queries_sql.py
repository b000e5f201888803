"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

SIMILAR_DOCUMENT_GROUPS = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, least(len(words), 1) + 1))
    ]) AS shingles
    FROM worded
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles)::BIGINT AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_BYTES = """
WITH
bytes AS (
    SELECT doc_id, generate_subscripts(digits, 1) AS place, unnest(digits) AS byte
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
),
strings AS (
    SELECT doc_id, generate_subscripts(strings, 1) AS place, unnest(strings) AS string
    FROM (
        SELECT doc_id, [raw[i:i + 49] FOR i IN range(1, octet_length(raw) - 48)] AS strings
        FROM (SELECT doc_id, encode(text) AS raw FROM documents)
    )
),
repeats AS (SELECT doc_id, place FROM strings QUALIFY doc_id > min(doc_id) OVER (PARTITION BY string)),
judged AS (
    SELECT bytes.*, coalesce(bytes.place - repeats.place < 50, false) AS removed
    FROM bytes ASOF LEFT JOIN repeats ON bytes.doc_id = repeats.doc_id AND bytes.place >= repeats.place
),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
)
SELECT
    doc_id,
    count(byte) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WORDS = r"""
WITH
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
phrases AS (
    SELECT doc_id, generate_subscripts(phrases, 1) AS place, unnest(phrases) AS phrase
    FROM (
        SELECT doc_id, [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, len(words) - 11)] AS phrases
        FROM worded
    )
),
repeats AS (SELECT doc_id, place FROM phrases QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
judged AS (
    SELECT placed.*, coalesce(placed.place - repeats.place < 13, false) AS removed
    FROM placed ASOF LEFT JOIN repeats ON placed.doc_id = repeats.doc_id AND placed.place >= repeats.place
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

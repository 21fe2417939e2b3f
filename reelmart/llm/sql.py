"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WINDOWS = """unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda i: {'first': i, 'passage': array_to_string(words[i:i + size - 1], ' ')}
    ), recursive := true)"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0
),
item_windows AS (SELECT item_id, {_WINDOWS} FROM items),
text_windows AS (SELECT doc_id, size, {_WINDOWS} FROM texts, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
    FROM text_windows JOIN (SELECT item_id, passage FROM item_windows) USING (passage)
),
findings AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN findings USING (doc_id)"""

"""Brute-force DuckDB reference SQL that the tests use to verify the results of some queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    first(item_id ORDER BY containment DESC, item_id) AS item_id,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
        list_inner_product(asked.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 1, 1)), lambda i: array_to_string(words[i + 1:i + 2], ' ')
    )) AS shingle
    FROM words WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner, one.size
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.doc_id, links.partner, reached.size
    FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, coalesce(min(partner), doc_id) AS component_id,
    component_id = doc_id AS kept
FROM documents LEFT JOIN reached USING (doc_id) GROUP BY doc_id
"""

"""DuckDB reference SQL for the ``queries`` expressible in plain SQL. Expects views named after the input tables."""

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS terms
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.terms, other.terms)::BIGINT AS score
    FROM vectors AS asking
    JOIN vectors AS other ON other.vec_id <> asking.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles AS one
    JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common
    JOIN sizes AS one ON one.doc_id = a
    JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes
JOIN reached USING (doc_id)
GROUP BY ALL
"""

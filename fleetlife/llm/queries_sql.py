"""Brute-force DuckDB equivalents of the corpus queries that can be expressed in plain SQL."""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[i : i + 3], ' ')
            FOR i IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
        FROM words
    ), shingles AS MATERIALIZED (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           doc_id = min(other) AS kept
    FROM reached JOIN sets USING (doc_id) GROUP BY doc_id"""

TOP_PRODUCTS = """
    WITH whole AS (
        SELECT vec_id, [floor(64 * x::double) FOR x IN embedding] AS vector FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::bigint AS score
        FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20"""

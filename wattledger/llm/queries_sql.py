"""Brute-force (all-pairs) DuckDB versions of the corpus queries that can be expressed in SQL."""

_COMPONENTS = """
reach AS (
    SELECT id, id AS other FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(translate(coalesce(text, ''),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT id,
           concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)),
nodes AS (SELECT id, count(shingle) AS size FROM split LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * n >= 80 * (a.size + b.size - n)),{_COMPONENTS}
SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)
"""

SIMILAR_VECTOR_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x <> 0 FOR x IN vector])),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.id <> b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9),{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id
"""

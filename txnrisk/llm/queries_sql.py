"""DuckDB reference implementations of the corpus queries expressible in SQL, run against views of the input tables.

They use brute-force pairwise comparison, so they are only suitable for small tables.
"""

# Requires the tables nodes (id) and links (a, b), with every edge listed in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

_WORDS_EXPR = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
nodes AS (
    SELECT doc_id AS id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, least(len(words), greatest(len(words) - 3, 1)))]) AS shingles
    FROM (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents)),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id <> y.id AND list_cosine_similarity(x.vector, y.vector) >= 0.93),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, nullif(IF(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), NULL), page_id) AS first
    FROM payloads)
SELECT * EXCLUDE (first), IF(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM referring"""

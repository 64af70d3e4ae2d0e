"""Reference SQL implementations of selected corpus jobs, written for clarity rather than scale.

The queries run in DuckDB over views named after the tables. Tests compare each job's output with its reference query.
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

NEAR_DUPLICATE_VECTORS_SQL = """
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM comparable a
    JOIN comparable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reachable(vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other_id) AS component_id,
       min(other_id) = vec_id AS kept
FROM reachable
GROUP BY vec_id
"""

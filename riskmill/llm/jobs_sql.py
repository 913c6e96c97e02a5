"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5"""

# Base32-encode the digest by converting each group of five hex digits to four base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS sha,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: substring(
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
        1 + ((('0x' || substring(sha, 1 + 5 * (i // 4), 5))::INT >> (15 - 5 * (i % 4))) & 31), 1)),
        '') AS payload_digest,
    IF(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads"""

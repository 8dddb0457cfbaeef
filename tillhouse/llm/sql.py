"""The corpus jobs that SQL can state, stated again for DuckDB by brute force. The tests compare the two."""

NEAREST_EMBEDDINGS = """
WITH signs AS (SELECT vec_id, list_filter(list_transform(embedding, lambda x, i: if(x > 0 AND NOT isnan(x), i, 0)),
                                          lambda i: i > 0) AS positive
               FROM embeddings WHERE embedding IS NOT NULL)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, distance
FROM (SELECT query.vec_id AS query_id, item.vec_id AS neighbour_id,
             CAST(len(query.positive) + len(item.positive) - 2 * len(list_intersect(query.positive, item.positive))
                  AS INTEGER) AS distance
      FROM signs query, signs item WHERE query.vec_id % 20 = 0)
QUALIFY rank <= 10"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + CAST('0b' || substr(CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR), 5 * i + 1, 5) AS INTEGER)]),
           '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
      FROM pages)"""

PAGE_VERDICTS = """
WITH parsed AS (
    SELECT page_id, translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, part.path
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part
          FROM pages)),
rules(decision, site, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/'))
SELECT page_id, host, path, site || start AS rule, coalesce(decision, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

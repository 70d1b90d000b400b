"""DuckDB reference queries for testing the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, len(w) AS n, unnest(w) AS word, unnest(range(len(w))) AS i FROM words)
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i = 0 OR i + 5 <= n
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM members) USING (doc_id)
GROUP BY doc_id, n"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(w), 10) AS n FROM texts WHERE is_item AND len(w) > 0
), windows AS (
    SELECT is_item, id, n, unnest(generate_series(1, len(w) - n + 1)) AS first,
           unnest([array_to_string(w[i:i + n - 1], ' ')
                   FOR i IN generate_series(1, len(w) - n + 1)]) AS phrase
    FROM texts JOIN lengths ON NOT is_item OR n = least(len(w), 10)
), hit_words AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.first, d.first + d.n)) AS word
    FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(w) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hit_words USING (id)
GROUP BY id, n_words"""

CAPTURE_INDEX = r"""
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest, coalesce(url, '') AS address,
           regexp_replace(lower(regexp_extract(url, '://([^/?#]*)', 1)),
                          '^(.*@)?(www\.)?|:(80|443)$', '', 'g') AS host
    FROM pages
), keyed AS (
    SELECT *, nullif(CASE WHEN payload_bytes >= 1000
           THEN max(page_id) OVER (PARTITION BY payload_digest) END, page_id) AS refers_to,
           CASE WHEN contains(address, '://')
           THEN array_to_string(list_reverse(string_split(host, '.')), ',') || ')/'
                || regexp_extract(address, '://[^/?#]*/?([^#]*)', 1)
           ELSE address END AS url_key
    FROM captures
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
       url_key, row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_no,
       row_number() OVER (ORDER BY url_key, page_id) - 1 AS position
FROM keyed"""

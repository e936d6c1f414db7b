-- Archived pages: storage key, UTF-8 byte length and SHA-256 of every captured page.
WITH k AS (
  SELECT capture_id, url, scraped_at, html,
         regexp_replace(regexp_replace(url, '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS k
  FROM captures WHERE html IS NOT NULL)
SELECT capture_id, url, CASE WHEN length(k) > 80 THEN right(k, 80) ELSE k END AS storage_key, scraped_at,
       octet_length(encode(html))::BIGINT AS html_bytes, sha256(html) AS html_sha256
FROM k

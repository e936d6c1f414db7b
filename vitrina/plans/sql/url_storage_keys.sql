-- Storage key (last 80 chars of the dashed URL) of each distinct captured URL.
WITH k AS (
  SELECT DISTINCT url, regexp_replace(regexp_replace(url, '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS k
  FROM captures)
SELECT url, CASE WHEN length(k) > 80 THEN right(k, 80) ELSE k END AS storage_key FROM k

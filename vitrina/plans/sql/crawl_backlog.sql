-- Known URLs without a fetched page, with the lists and seeds that name them and the failed tries.
WITH raw AS (
  SELECT 'list' AS kind, list_name AS origin, line AS url FROM url_lines
  WHERE NOT starts_with(regexp_replace(line, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+', ''), '#')
  UNION ALL SELECT 'seed', NULL, seed_url FROM related_links
  UNION ALL SELECT 'link', seed_url, other_url FROM related_links
  UNION ALL SELECT CASE WHEN http_status = 200 AND html IS NOT NULL THEN 'page' ELSE 'failed' END, capture_id::VARCHAR, url FROM captures),
s AS (SELECT kind,
        split_part(regexp_replace(origin, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS o,
        split_part(regexp_replace(url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS s FROM raw),
n AS (SELECT kind, CASE WHEN o LIKE '%/' AND length(o) > 8 THEN o[1:length(o) - 1] ELSE o END AS origin,
             CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS url FROM s)
SELECT url, count(DISTINCT origin) FILTER (kind = 'list') AS n_lists,
       count(DISTINCT origin) FILTER (kind = 'link') AS n_seeds, count(*) FILTER (kind = 'failed') AS n_failed
FROM n WHERE url <> ''
GROUP BY url HAVING count(*) FILTER (kind = 'page') = 0 AND bool_or(kind IN ('list', 'seed', 'link'))

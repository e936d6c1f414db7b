-- One entry per building project, by the id in its URL, with the details of its newest capture.
WITH t AS (SELECT DISTINCT url, scraped_at, nombre, direccion, moneda, precio_desde FROM project_rows),
s AS (SELECT *, split_part(regexp_replace(url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS s FROM t),
n AS (SELECT *, CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS u FROM s),
p AS (SELECT *, regexp_replace(split_part(u, '?', 1), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '') AS path,
             nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS d FROM n),
k AS (SELECT *, coalesce(nullif(regexp_extract(path, '^/proyecto/venta-de-departamento-([0-9]+)-', 1), ''),
                         nullif(regexp_extract(path, '-([0-9]+)$', 1), ''), u) AS project_key FROM p),
newest AS (SELECT DISTINCT ON (project_key) * FROM k ORDER BY project_key, scraped_at DESC, url),
district AS (SELECT DISTINCT ON (project_key) project_key, d FROM k WHERE d IS NOT NULL ORDER BY project_key, scraped_at DESC, url),
totals AS (SELECT project_key, count(DISTINCT url) AS n_urls, count(DISTINCT (url, scraped_at)) AS n_captures,
                  min(scraped_at) AS first_seen, max(scraped_at) AS last_seen FROM k GROUP BY 1)
SELECT totals.*, nombre, direccion, moneda, precio_desde, district.d AS distrito
FROM totals JOIN newest USING (project_key) LEFT JOIN district USING (project_key)

-- One project row per URL and UTC day: the newest capture of the day.
WITH p AS (
  SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows),
r AS (SELECT *, row_number() OVER (PARTITION BY url, as_of_date ORDER BY scraped_at DESC) AS rn FROM p)
SELECT sha1(url || '|' || strftime(as_of_date, '%Y-%m-%d')) AS project_day_id, url, as_of_date, fuente, nombre,
       direccion, moneda, precio_desde, scraped_at, n_tipologias,
       nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito,
       nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 2), '') AS slug
FROM r WHERE rn = 1

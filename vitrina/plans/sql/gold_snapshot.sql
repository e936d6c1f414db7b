-- Typology snapshot: every typology row with UTC day, day ids, district and slug.
WITH p AS (SELECT DISTINCT url, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows),
t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows)
SELECT t.url, t.scraped_at, t.card_pos, t.modelo, t.as_of_date,
       CASE WHEN p.url IS NOT NULL THEN sha1(t.url || '|' || strftime(t.as_of_date, '%Y-%m-%d')) END AS project_day_id,
       sha1(t.url || '|' || coalesce(t.modelo, 'None') || '|' || strftime(t.as_of_date, '%Y-%m-%d')) AS typology_day_id,
       nullif(regexp_extract(t.url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito,
       nullif(regexp_extract(t.url, '/departamentos/([^/]+)/([^/?#]+)', 2), '') AS slug,
       t.banos::DOUBLE AS banos,
       CASE WHEN isnan(t.area_m2) THEN NULL ELSE t.area_m2 END AS area_m2,
       CASE WHEN isnan(t.precio_desde) THEN NULL ELSE t.precio_desde END AS precio_desde,
       t.unidades_disponibles, t.parse_ok
FROM t LEFT JOIN p ON t.url = p.url AND t.as_of_date = p.as_of_date

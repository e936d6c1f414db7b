-- Top 20 typologies per segment on the latest day, by units then area.
WITH p AS (SELECT DISTINCT url, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows),
t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
l AS (SELECT * FROM t WHERE as_of_date = (SELECT max(as_of_date) FROM t)),
s AS (
  SELECT l.*, sha1(l.url || '|' || coalesce(l.modelo, 'None') || '|' || strftime(l.as_of_date, '%Y-%m-%d'))
           AS typology_day_id,
         nullif(regexp_extract(l.url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito
  FROM l LEFT JOIN p ON l.url = p.url AND l.as_of_date = p.as_of_date),
k AS (
  SELECT *, coalesce(distrito, 'NA') || '|' ||
         CASE WHEN precio_desde IS NULL OR isnan(precio_desde) THEN 'NA' WHEN precio_desde <= 90000 THEN '<=90k'
              WHEN precio_desde <= 120000 THEN '<=120k' WHEN precio_desde <= 160000 THEN '<=160k'
              ELSE '>160k' END || '|' || coalesce(dormitorios, 0)::VARCHAR || 'd' AS segment_key
  FROM s),
r AS (
  SELECT *, row_number() OVER (PARTITION BY segment_key ORDER BY unidades_disponibles DESC NULLS LAST,
         CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END DESC NULLS LAST, typology_day_id, card_pos,
         scraped_at DESC) AS rank
  FROM k)
SELECT segment_key, rank::INTEGER AS rank, typology_day_id, url, card_pos, scraped_at, unidades_disponibles,
       CASE WHEN isnan(area_m2) THEN NULL ELSE area_m2 END AS area_m2
FROM r WHERE rank <= 20

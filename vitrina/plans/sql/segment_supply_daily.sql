-- Unit types, units and price range per market segment and day.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
n AS (SELECT url, as_of_date, max(scraped_at) AS scraped_at FROM t GROUP BY 1, 2),
g AS (
  SELECT DISTINCT ON (url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date)
         url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date, precio_desde, moneda, unidades_disponibles
  FROM t SEMI JOIN n USING (url, as_of_date, scraped_at) WHERE parse_ok
  ORDER BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date, card_pos),
p AS (SELECT *, CASE WHEN isnan(precio_desde) THEN NULL ELSE precio_desde END AS p,
             nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito FROM g)
SELECT as_of_date,
       coalesce(distrito, 'NA') || '|' ||
       CASE WHEN p IS NULL THEN 'NA' WHEN p <= 90000 THEN '<=90k' WHEN p <= 120000 THEN '<=120k'
            WHEN p <= 160000 THEN '<=160k' ELSE '>160k' END || '|' || coalesce(dormitorios, 0)::VARCHAR || 'd' AS segment_key,
       count(*) AS n_unit_types, coalesce(sum(unidades_disponibles), 0)::BIGINT AS units, min(p) AS min_precio, max(p) AS max_precio
FROM p GROUP BY 1, 2

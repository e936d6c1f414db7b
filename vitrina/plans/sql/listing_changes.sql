-- Unit types new, gone or changed on a page since its previous captured day.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
n AS (SELECT url, as_of_date, max(scraped_at) AS scraped_at FROM t GROUP BY 1, 2),
g AS (
  SELECT DISTINCT ON (url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date)
         url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date, precio_desde, moneda, unidades_disponibles
  FROM t SEMI JOIN n USING (url, as_of_date, scraped_at) WHERE parse_ok
  ORDER BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date, card_pos),
d AS (SELECT url, as_of_date, lag(as_of_date) OVER (PARTITION BY url ORDER BY as_of_date) AS prev_date
      FROM (SELECT DISTINCT url, as_of_date FROM g)),
later AS (SELECT g.*, prev_date FROM g JOIN d USING (url, as_of_date) WHERE prev_date IS NOT NULL),
earlier AS (SELECT g.* EXCLUDE (as_of_date), d.as_of_date, d.prev_date FROM g JOIN d ON g.url = d.url AND g.as_of_date = d.prev_date)
SELECT coalesce(a.url, b.url) AS url, coalesce(a.modelo, b.modelo) AS modelo, coalesce(a.dormitorios, b.dormitorios) AS dormitorios,
       coalesce(a.banos, b.banos) AS banos, coalesce(a.area_m2, b.area_m2) AS area_m2, coalesce(a.piso_min, b.piso_min) AS piso_min,
       coalesce(a.piso_max, b.piso_max) AS piso_max, coalesce(a.as_of_date, b.as_of_date) AS as_of_date,
       coalesce(a.prev_date, b.prev_date) AS prev_date,
       CASE WHEN b.url IS NULL THEN 'new' WHEN a.url IS NULL THEN 'gone' ELSE 'changed' END AS change,
       a.precio_desde, b.precio_desde AS prev_precio_desde, a.moneda, b.moneda AS prev_moneda,
       a.unidades_disponibles, b.unidades_disponibles AS prev_unidades_disponibles
FROM later a FULL JOIN earlier b
  ON a.url = b.url AND a.as_of_date = b.as_of_date AND a.modelo = b.modelo AND a.dormitorios IS NOT DISTINCT FROM b.dormitorios
 AND a.banos IS NOT DISTINCT FROM b.banos AND a.area_m2 IS NOT DISTINCT FROM b.area_m2
 AND a.piso_min IS NOT DISTINCT FROM b.piso_min AND a.piso_max IS NOT DISTINCT FROM b.piso_max
WHERE a.url IS NULL OR b.url IS NULL OR a.precio_desde IS DISTINCT FROM b.precio_desde OR a.moneda IS DISTINCT FROM b.moneda
   OR a.unidades_disponibles IS DISTINCT FROM b.unidades_disponibles

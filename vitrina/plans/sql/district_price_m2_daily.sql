-- Average price/m2, unit types and projects per district, UTC day and currency.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
n AS (SELECT url, as_of_date, max(scraped_at) AS scraped_at FROM t GROUP BY 1, 2),
d AS (
  SELECT DISTINCT ON (t.url, t.scraped_at, t.card_pos) t.*
  FROM t JOIN n ON t.url = n.url AND t.as_of_date = n.as_of_date AND t.scraped_at = n.scraped_at
  WHERE t.parse_ok)
SELECT nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito, as_of_date, moneda,
       count(*)::BIGINT AS n_typologies, count(DISTINCT url)::BIGINT AS n_projects,
       avg(precio_desde / area_m2) AS avg_precio_m2
FROM d WHERE precio_desde IS NOT NULL AND area_m2 > 0 GROUP BY 1, 2, 3

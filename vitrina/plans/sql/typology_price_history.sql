-- Daily price per typology key and its change from the key's previous captured day.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
n AS (SELECT url, as_of_date, max(scraped_at) AS scraped_at FROM t GROUP BY 1, 2),
d AS (
  SELECT DISTINCT ON (t.url, t.scraped_at, t.card_pos) t.*
  FROM t JOIN n ON t.url = n.url AND t.as_of_date = n.as_of_date AND t.scraped_at = n.scraped_at
  WHERE t.parse_ok),
g AS (
  SELECT url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, as_of_date,
         arg_min_null(precio_desde, card_pos) AS precio_desde
  FROM d GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
SELECT *, lag(as_of_date) OVER w AS prev_date, lag(precio_desde) OVER w AS prev_precio,
       precio_desde - lag(precio_desde) OVER w AS delta
FROM g
WINDOW w AS (PARTITION BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max ORDER BY as_of_date)

-- Units available per URL and UTC day, and the change since the previous captured day.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
n AS (SELECT url, as_of_date, max(scraped_at) AS scraped_at FROM t GROUP BY 1, 2),
d AS (
  SELECT DISTINCT ON (t.url, t.scraped_at, t.card_pos) t.*
  FROM t JOIN n ON t.url = n.url AND t.as_of_date = n.as_of_date AND t.scraped_at = n.scraped_at
  WHERE t.parse_ok),
g AS (
  SELECT url, as_of_date, coalesce(sum(unidades_disponibles), 0)::BIGINT AS units, count(*)::BIGINT AS n_typologies
  FROM d GROUP BY 1, 2)
SELECT url, as_of_date, units, n_typologies, lag(units) OVER (PARTITION BY url ORDER BY as_of_date) AS prev_units,
       units - lag(units) OVER (PARTITION BY url ORDER BY as_of_date) AS units_change
FROM g

-- Typology rows of each URL's newest capture, copies once.
WITH latest AS (SELECT url, max(scraped_at) AS scraped_at FROM project_rows GROUP BY url)
SELECT DISTINCT t.url, t.scraped_at, t.card_pos, t.modelo, t.precio_desde, t.area_m2, t.parse_ok
FROM typology_rows t JOIN latest l ON t.url = l.url AND t.scraped_at = l.scraped_at

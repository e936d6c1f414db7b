-- Consolidated report rows: deduplicated typologies with price/m2 and UTC wall-clock capture time.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max
      ORDER BY scraped_at DESC NULLS LAST, card_pos ASC) AS rn
    FROM typology_rows) WHERE rn = 1)
SELECT url, proyecto, modelo, area_m2, precio_desde, moneda, unidades_disponibles, piso_min, piso_max, dormitorios,
       banos, raw, parse_ok, fuente, card_pos, CASE WHEN area_m2 <> 0 THEN precio_desde / area_m2 END AS precio_m2,
       timezone('UTC', scraped_at) AS scraped_at
FROM d

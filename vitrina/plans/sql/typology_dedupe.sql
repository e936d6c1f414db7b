-- Newest silver row per typology key (nulls equal), then lowest card_pos.
SELECT url, modelo, dormitorios, banos, area_m2, piso_min, piso_max, precio_desde, moneda,
       unidades_disponibles, raw, parse_ok, proyecto, fuente, scraped_at, card_pos
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max
    ORDER BY scraped_at DESC NULLS LAST, card_pos ASC) AS rn
  FROM typology_rows)
WHERE rn = 1

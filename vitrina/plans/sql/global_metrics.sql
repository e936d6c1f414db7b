-- The project measures over all deduplicated typologies, plus distinct project names.
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY url, modelo, dormitorios, banos, area_m2, piso_min, piso_max
      ORDER BY scraped_at DESC NULLS LAST, card_pos ASC) AS rn
    FROM typology_rows) WHERE rn = 1),
m AS (SELECT *, CASE WHEN area_m2 <> 0 THEN precio_desde / area_m2 END AS precio_m2 FROM d)
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE parse_ok)::BIGINT AS n_parse_ok,
       count(*) FILTER (WHERE NOT parse_ok)::BIGINT AS n_parse_fail,
       coalesce(sum(unidades_disponibles), 0)::BIGINT AS sum_unidades_disponibles,
       min(precio_desde) AS min_precio, avg(precio_desde) AS avg_precio, max(precio_desde) AS max_precio,
       min(precio_m2) AS min_precio_m2, avg(precio_m2) AS avg_precio_m2, max(precio_m2) AS max_precio_m2,
       count(DISTINCT proyecto)::BIGINT AS n_proyectos
FROM m

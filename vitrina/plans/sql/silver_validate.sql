-- Silver typology rows that break their parse rules, with the first failing reason.
WITH r AS (
  SELECT url, scraped_at, card_pos,
         CASE WHEN parse_ok AND modelo = '' THEN 'no_model'
              WHEN parse_ok AND moneda NOT IN ('S/', 'US$') THEN 'bad_currency'
              WHEN parse_ok AND piso_max < piso_min THEN 'bad_floors'
              WHEN area_m2 < 0 OR isnan(area_m2) OR precio_desde < 0 OR isnan(precio_desde) THEN 'bad_number'
              WHEN NOT parse_ok AND modelo <> '' THEN 'reject_with_model'
         END AS reason
  FROM typology_rows)
SELECT * FROM r WHERE reason IS NOT NULL

-- Price per square metre of every stored typology row.
SELECT url, scraped_at, card_pos, precio_desde, area_m2,
       CASE WHEN area_m2 <> 0 THEN precio_desde / area_m2 END AS precio_m2
FROM typology_rows

-- Published snapshot (days before the last) merged with the last two days; incoming wins.
WITH t AS (
  SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
s AS (
  SELECT *, sha1(url || '|' || coalesce(modelo, 'None') || '|' || strftime(as_of_date, '%Y-%m-%d'))
           AS typology_day_id,
         CASE WHEN isnan(precio_desde) THEN NULL ELSE precio_desde END AS precio
  FROM t),
cut AS (SELECT max(as_of_date) AS d FROM s),
tgt AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY typology_day_id ORDER BY scraped_at DESC, card_pos) rn
                 FROM s WHERE as_of_date < (SELECT d FROM cut)) WHERE rn = 1),
inc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY typology_day_id ORDER BY scraped_at DESC, card_pos) rn
                 FROM s WHERE as_of_date >= (SELECT d FROM cut) - INTERVAL 1 DAY) WHERE rn = 1)
SELECT typology_day_id, url, modelo, as_of_date, scraped_at, card_pos, precio AS precio_desde,
       TIMESTAMPTZ '2026-01-02 00:00:00+00' AS updated_at
FROM inc
UNION ALL
SELECT typology_day_id, url, modelo, as_of_date, scraped_at, card_pos, precio AS precio_desde,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS updated_at
FROM tgt WHERE typology_day_id NOT IN (SELECT typology_day_id FROM inc)

-- Typology snapshot rows on the single greatest UTC day.
WITH t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows)
SELECT url, scraped_at, card_pos, as_of_date,
       sha1(url || '|' || coalesce(modelo, 'None') || '|' || strftime(as_of_date, '%Y-%m-%d')) AS typology_day_id
FROM t WHERE as_of_date = (SELECT max(as_of_date) FROM t)

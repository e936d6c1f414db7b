-- Project and typology day ids per distinct (url, modelo, day).
WITH d AS (SELECT DISTINCT url, modelo, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows)
SELECT url, modelo, as_of_date,
       sha1(coalesce(url, 'None') || '|' || strftime(as_of_date, '%Y-%m-%d')) AS project_day_id,
       sha1(coalesce(url, 'None') || '|' || coalesce(modelo, 'None') || '|' || strftime(as_of_date, '%Y-%m-%d'))
         AS typology_day_id
FROM d

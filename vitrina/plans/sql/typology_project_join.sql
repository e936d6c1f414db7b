-- Every typology row with its project day snapshot's id, district and slug (left join).
WITH p AS (
  SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows),
snap AS (
  SELECT url, as_of_date, sha1(url || '|' || strftime(as_of_date, '%Y-%m-%d')) AS project_day_id,
         nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito,
         nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 2), '') AS slug
  FROM (SELECT DISTINCT url, as_of_date FROM p)),
t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows)
SELECT t.url, t.scraped_at, t.card_pos, t.as_of_date, s.project_day_id, s.distrito, s.slug
FROM t LEFT JOIN snap s ON t.url = s.url AND t.as_of_date = s.as_of_date

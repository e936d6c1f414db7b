-- Market segment of every snapshot typology: district, price bucket, bedrooms.
WITH p AS (SELECT DISTINCT url, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows),
t AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM typology_rows),
s AS (
  SELECT t.url, t.scraped_at, t.card_pos,
         nullif(regexp_extract(t.url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito,
         CASE WHEN isnan(t.precio_desde) THEN NULL ELSE t.precio_desde END AS precio_desde, t.dormitorios
  FROM t LEFT JOIN p ON t.url = p.url AND t.as_of_date = p.as_of_date),
b AS (
  SELECT *, CASE WHEN precio_desde IS NULL THEN 'NA' WHEN precio_desde <= 90000 THEN '<=90k'
                 WHEN precio_desde <= 120000 THEN '<=120k' WHEN precio_desde <= 160000 THEN '<=160k'
                 ELSE '>160k' END AS budget_bucket
  FROM s)
SELECT url, scraped_at, card_pos, distrito, precio_desde, dormitorios, budget_bucket,
       coalesce(distrito, 'NA') || '|' || budget_bucket || '|' || coalesce(dormitorios, 0)::VARCHAR || 'd' AS segment_key
FROM b

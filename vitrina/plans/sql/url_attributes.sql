-- District, slug and project id of every distinct listing URL.
WITH u AS (SELECT url FROM project_rows UNION SELECT url FROM captures UNION SELECT other_url FROM related_links),
p AS (
  SELECT url, regexp_replace(split_part(split_part(url, '#', 1), '?', 1), '^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*', '')
           AS path
  FROM u)
SELECT url,
       nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 1), '') AS distrito,
       nullif(regexp_extract(url, '/departamentos/([^/]+)/([^/?#]+)', 2), '') AS slug,
       nullif(regexp_extract(path, '-([0-9]+)$', 1), '') AS project_id
FROM p

-- Each distinct input text with its normalised URL.
WITH i AS (
  SELECT line AS input FROM url_lines UNION SELECT seed_url FROM related_links UNION SELECT other_url FROM related_links),
s AS (SELECT input, split_part(regexp_replace(input, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS s FROM i)
SELECT input, CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS url FROM s

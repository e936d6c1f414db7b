-- Per normalised target URL: distinct normalised seeds linking to it and the smallest title.
WITH l AS (
  SELECT split_part(regexp_replace(seed_url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS s,
         split_part(regexp_replace(other_url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS o, other_title
  FROM related_links),
n AS (
  SELECT CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS seed_url,
         CASE WHEN o LIKE '%/' AND length(o) > 8 THEN o[1:length(o) - 1] ELSE o END AS other_url, other_title
  FROM l)
SELECT other_url, count(DISTINCT seed_url)::BIGINT AS n_seeds, min(other_title) AS first_title FROM n GROUP BY 1

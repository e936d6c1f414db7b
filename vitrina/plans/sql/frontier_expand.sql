-- Three hops of frontier growth from the smallest normalised seed URL; each bank holds unseen URLs only.
WITH t AS (
  SELECT split_part(regexp_replace(seed_url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS s,
         split_part(regexp_replace(other_url, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g'), '#', 1) AS o
  FROM related_links),
e AS (
  SELECT DISTINCT CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS s,
                  CASE WHEN o LIKE '%/' AND length(o) > 8 THEN o[1:length(o) - 1] ELSE o END AS o
  FROM t),
k0 AS (SELECT min(s) AS url FROM e),
b1 AS (SELECT DISTINCT o AS url FROM e WHERE s IN (SELECT url FROM k0) AND o NOT IN (SELECT url FROM k0)),
k1 AS (SELECT url FROM k0 UNION SELECT url FROM b1),
b2 AS (SELECT DISTINCT o AS url FROM e WHERE s IN (SELECT url FROM b1) AND o NOT IN (SELECT url FROM k1)),
k2 AS (SELECT url FROM k1 UNION SELECT url FROM b2),
b3 AS (SELECT DISTINCT o AS url FROM e WHERE s IN (SELECT url FROM b2) AND o NOT IN (SELECT url FROM k2))
SELECT url, 1 AS hop FROM b1 UNION ALL SELECT url, 2 AS hop FROM b2 UNION ALL SELECT url, 3 AS hop FROM b3

-- Ordered, normalised, duplicate-free URL lists.
WITH t AS (
  SELECT list_name, line_no, regexp_replace(line, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS e FROM url_lines),
s AS (SELECT list_name, line_no, split_part(e, '#', 1) AS s FROM t WHERE e <> '' AND NOT starts_with(e, '#')),
n AS (
  SELECT list_name, line_no, CASE WHEN s LIKE '%/' AND length(s) > 8 THEN s[1:length(s) - 1] ELSE s END AS url FROM s)
SELECT list_name, min(line_no) AS pos, url FROM n WHERE url <> '' GROUP BY list_name, url

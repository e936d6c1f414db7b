-- Per-URL row counts over every stored silver typology row.
SELECT url, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE parse_ok)::BIGINT AS n_parse_ok
FROM typology_rows GROUP BY url

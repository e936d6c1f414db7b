-- Rejected share of silver rows per URL and UTC day, copies counted once.
WITH r AS (SELECT DISTINCT url, scraped_at, card_pos, parse_ok FROM typology_rows)
SELECT url, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date,
       count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE NOT parse_ok)::BIGINT AS n_rejects,
       (count(*) FILTER (WHERE NOT parse_ok)) / count(*) AS reject_rate
FROM r GROUP BY 1, 2

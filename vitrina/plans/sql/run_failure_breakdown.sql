-- Failed URLs per run and error type, and their share of the run's current outcomes.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1),
t AS (SELECT run_id, count(*) AS total FROM l GROUP BY run_id)
SELECT l.run_id, l.error_type, count(*)::BIGINT AS n_fail, count(*) / any_value(t.total) AS share
FROM l JOIN t ON l.run_id = t.run_id WHERE l.status = 'fail' GROUP BY 1, 2

-- Every successful outcome of a URL labelled against its previous successful outcome.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1 AND status = 'ok'),
a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY created_at DESC) AS rn
                 FROM artifacts) WHERE rn = 1 AND artifact_type = 'tipologias_parquet'),
h AS (SELECT run_id, url, arg_max_null(sha256, created_at) AS cur_sha256 FROM a GROUP BY 1, 2),
o AS (SELECT r.run_id, r.url, r.created_at, h.cur_sha256 FROM r LEFT JOIN h ON r.run_id = h.run_id AND r.url = h.url),
w AS (
  SELECT *, lag(run_id) OVER (PARTITION BY url ORDER BY created_at, run_id) AS compare_to_run_id,
         lag(cur_sha256) OVER (PARTITION BY url ORDER BY created_at, run_id) AS prev_sha256,
         row_number() OVER (PARTITION BY url ORDER BY created_at, run_id) AS k
  FROM o)
SELECT run_id, url, created_at,
       CASE WHEN k = 1 THEN 'new_url'
            WHEN cur_sha256 IS NOT NULL AND prev_sha256 IS NOT NULL AND cur_sha256 = prev_sha256 THEN 'no_change'
            ELSE 'changed' END AS diff_status,
       compare_to_run_id, cur_sha256, prev_sha256
FROM w

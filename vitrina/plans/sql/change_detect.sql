-- For the most recently started run: each successful URL as new, unchanged or changed.
WITH run AS (SELECT arg_max(run_id, (started_at, run_id)) AS r FROM runs),
res AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1 AND status = 'ok'),
a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY created_at DESC) AS rn
                 FROM artifacts) WHERE rn = 1 AND artifact_type = 'tipologias_parquet'),
pairs AS (
  SELECT res.run_id, res.url, res.created_at, a.sha256, a.created_at AS a_at, a.path
  FROM res JOIN a ON res.run_id = a.run_id AND res.url = a.url),
cur AS (
  SELECT url, arg_max_null(sha256, (created_at, run_id, a_at, path)) AS cur_sha256, max(created_at) AS cur_at
  FROM pairs WHERE run_id = (SELECT r FROM run) GROUP BY url),
prev AS (
  SELECT p.url, arg_max(p.run_id, (p.created_at, p.run_id, p.a_at, p.path)) AS compare_to_run_id,
         arg_max_null(p.sha256, (p.created_at, p.run_id, p.a_at, p.path)) AS prev_sha256
  FROM pairs p JOIN cur c ON p.url = c.url
  WHERE p.run_id <> (SELECT r FROM run) AND p.created_at < c.cur_at GROUP BY p.url)
SELECT (SELECT r FROM run) AS run_id, c.url, p.compare_to_run_id,
       CASE WHEN p.url IS NULL THEN 'new_url'
            WHEN c.cur_sha256 IS NOT NULL AND p.prev_sha256 IS NOT NULL AND c.cur_sha256 = p.prev_sha256
              THEN 'no_change' ELSE 'changed' END AS diff_status,
       CASE WHEN p.url IS NULL THEN to_json({'cur_sha256': c.cur_sha256})::VARCHAR
            ELSE to_json({'cur_sha256': c.cur_sha256, 'prev_sha256': p.prev_sha256})::VARCHAR END AS diff_json
FROM cur c LEFT JOIN prev p ON c.url = p.url

-- Per URL: run and typology-file hash of its newest successful outcome.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1 AND status = 'ok'),
a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY created_at DESC) AS rn
                 FROM artifacts) WHERE rn = 1 AND artifact_type = 'tipologias_parquet'),
p AS (
  SELECT r.url, r.run_id, a.sha256, r.created_at AS result_created_at,
         row_number() OVER (PARTITION BY r.url ORDER BY r.created_at DESC, r.run_id DESC, a.created_at DESC, a.path DESC)
           AS k
  FROM r JOIN a ON r.run_id = a.run_id AND r.url = a.url)
SELECT url, run_id, sha256, result_created_at FROM p WHERE k = 1

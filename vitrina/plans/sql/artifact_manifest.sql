-- Files, bytes, rows and unhashed files per run and artifact type (newest write per path).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY created_at DESC) AS rn
                 FROM artifacts) WHERE rn = 1)
SELECT run_id, artifact_type, count(*)::BIGINT AS n_files, sum(bytes)::BIGINT AS total_bytes,
       coalesce(sum(rows), 0)::BIGINT AS total_rows, count(*) FILTER (WHERE sha256 IS NULL)::BIGINT AS n_without_hash
FROM l GROUP BY 1, 2

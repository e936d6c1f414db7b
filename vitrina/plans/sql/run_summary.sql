-- Run metadata with ok, fail, pending counts and the span of its current outcomes.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1),
a AS (
  SELECT run_id, count(*) FILTER (WHERE status = 'ok') AS ok_count, count(*) FILTER (WHERE status = 'fail')
           AS fail_count, count(*) AS n_results, min(created_at) AS first_result_at, max(created_at) AS last_result_at
  FROM l GROUP BY run_id)
SELECT r.run_id, r.source, r.started_at, r.urls_count,
       coalesce(a.ok_count, 0)::BIGINT AS ok_count, coalesce(a.fail_count, 0)::BIGINT AS fail_count,
       coalesce(a.n_results, 0)::BIGINT AS n_results,
       greatest(r.urls_count - coalesce(a.n_results, 0), 0)::BIGINT AS pending_count,
       a.first_result_at, a.last_result_at
FROM runs r LEFT JOIN a ON r.run_id = a.run_id

-- Per URL: latest outcome, last success time, and failures since the last success.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn
                 FROM url_results) WHERE rn = 1),
u AS (
  SELECT url, arg_max(status, (created_at, run_id)) AS last_status, arg_max(run_id, (created_at, run_id)) AS last_run_id,
         max(created_at) AS last_at, max(created_at) FILTER (WHERE status = 'ok') AS last_ok_at
  FROM l GROUP BY url)
SELECT u.url, u.last_status, u.last_run_id, u.last_at, u.last_ok_at,
       (SELECT count(*) FROM l WHERE l.url = u.url AND l.status = 'fail'
          AND (u.last_ok_at IS NULL OR l.created_at > u.last_ok_at))::BIGINT AS fail_streak
FROM u

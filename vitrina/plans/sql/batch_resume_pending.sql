-- URLs of the first list still lacking an ok outcome in the most recently started run.
WITH lst AS (SELECT min(list_name) AS l FROM url_lines),
run AS (SELECT arg_max(run_id, (started_at, run_id)) AS r FROM runs),
t AS (
  SELECT line_no, regexp_replace(line, '^[\s\x{1c}-\x{1f}\x{85}\pZ]+|[\s\x{1c}-\x{1f}\x{85}\pZ]+$', '', 'g') AS e
  FROM url_lines WHERE list_name = (SELECT l FROM lst)),
u AS (SELECT e AS url, min(line_no) AS pos FROM t WHERE e <> '' AND NOT starts_with(e, '#') GROUP BY e),
res AS (
  SELECT url, status FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY created_at DESC) AS rn
    FROM url_results WHERE run_id = (SELECT r FROM run)) WHERE rn = 1)
SELECT u.pos, u.url, res.status AS last_status
FROM u LEFT JOIN res ON u.url = res.url WHERE res.status IS NULL OR res.status <> 'ok'

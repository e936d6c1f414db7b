-- Current outcome per (run_id, url): the newest write.
SELECT run_id, url, status, error_type, error_msg, duration_ms, tipologias_rows, parse_ok_rows, parse_fail_rows,
       created_at
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY created_at DESC) AS rn FROM url_results)
WHERE rn = 1

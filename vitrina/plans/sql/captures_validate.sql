-- Captures that cannot be parsed, with the first failing reason.
WITH r AS (
  SELECT capture_id, url, http_status,
         CASE WHEN html IS NULL OR NOT regexp_matches(html, '[^\s\x{1c}-\x{1f}\x{85}\pZ]') THEN 'no_html'
              WHEN http_status IS NULL OR http_status <> 200 THEN 'http_status'
              WHEN capture_mode IS NULL OR capture_mode NOT IN ('static', 'rendered') THEN 'bad_mode'
              WHEN url IS NULL OR NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')) THEN 'bad_url'
         END AS reason
  FROM captures)
SELECT * FROM r WHERE reason IS NOT NULL

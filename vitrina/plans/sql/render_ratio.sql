-- Rendered vs static HTML size for the same URL and run (latest static at or before it).
WITH c AS (SELECT capture_id, url, run_id, scraped_at, capture_mode, length(html) AS n FROM captures WHERE html IS NOT NULL),
p AS (
  SELECT r.capture_id AS rendered_capture_id, s.capture_id AS static_capture_id, r.url, r.n AS rn, s.n AS sn,
         row_number() OVER (PARTITION BY r.capture_id ORDER BY s.scraped_at DESC, s.capture_id DESC) AS k
  FROM c r JOIN c s ON r.url = s.url AND r.run_id = s.run_id AND s.scraped_at <= r.scraped_at
  WHERE r.capture_mode = 'rendered' AND s.capture_mode = 'static')
SELECT rendered_capture_id, static_capture_id, url, round_even(rn / greatest(1, sn), 2) AS ratio FROM p WHERE k = 1

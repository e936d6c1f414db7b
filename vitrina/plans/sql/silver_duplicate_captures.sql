-- Captures stored more than once among silver project rows.
SELECT url, scraped_at, count(*)::BIGINT AS copies FROM project_rows GROUP BY 1, 2 HAVING count(*) > 1

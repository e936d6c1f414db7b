-- Snapshot day (UTC date) of each distinct capture.
SELECT DISTINCT url, scraped_at, CAST(timezone('UTC', scraped_at) AS DATE) AS as_of_date FROM project_rows

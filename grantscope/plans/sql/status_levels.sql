SELECT status AS level, CAST(row_number() OVER (ORDER BY status) AS INTEGER) AS code FROM (SELECT DISTINCT status FROM curated WHERE status IS NOT NULL)

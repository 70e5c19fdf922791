SELECT count(*) AS n FROM (SELECT DISTINCT proj_rcn FROM active WHERE part_id IS NULL)

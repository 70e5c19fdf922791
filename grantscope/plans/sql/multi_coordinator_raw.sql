SELECT proj_rcn, count(*) AS n FROM raw WHERE role = 'coordinator' GROUP BY 1 HAVING count(*) > 1

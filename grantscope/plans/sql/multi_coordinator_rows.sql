SELECT * FROM raw WHERE proj_rcn IN (SELECT proj_rcn FROM raw WHERE role = 'coordinator' GROUP BY 1 HAVING count(*) > 1)

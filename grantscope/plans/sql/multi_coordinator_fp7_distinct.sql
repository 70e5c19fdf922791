SELECT proj_rcn, count(*) AS n FROM (SELECT DISTINCT * FROM participants WHERE framework = 'FP7') WHERE role = 'coordinator' GROUP BY 1 HAVING count(*) > 1

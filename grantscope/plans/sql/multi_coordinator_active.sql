SELECT proj_rcn, count(*) AS n FROM active WHERE role = 'coordinator' GROUP BY 1 HAVING count(*) > 1

SELECT framework, proj_rcn, count(*) AS n FROM live_participants WHERE role = 'coordinator' GROUP BY 1, 2 HAVING count(*) > 1

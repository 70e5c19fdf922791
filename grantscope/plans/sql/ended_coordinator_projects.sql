SELECT proj_rcn, count(*) AS n FROM participants WHERE framework = 'H2020' AND role = 'coordinator' AND end_of_part GROUP BY 1 HAVING count(*) > 1

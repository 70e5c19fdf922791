tot AS (SELECT framework, proj_rcn, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM live_participants GROUP BY 1, 2)
SELECT c.proj_rcn, c.framework, c.ec_max_contr, t.total_contr FROM newest_projects c JOIN tot t USING (framework, proj_rcn)
WHERE c.ec_max_contr IS NOT NULL AND t.total_contr > c.ec_max_contr

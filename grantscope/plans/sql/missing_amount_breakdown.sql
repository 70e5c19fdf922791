SELECT framework, role, count(*) FILTER (WHERE ec_contr IS NULL) AS n_missing, count(*) FILTER (WHERE ec_contr IS NOT NULL) AS n_present FROM active GROUP BY 1, 2

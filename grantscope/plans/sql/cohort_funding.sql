SELECT framework, d_uni_acro, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM curated WHERE d_uni = 'Y' GROUP BY 1, 2

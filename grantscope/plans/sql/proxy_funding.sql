SELECT framework, d_uni_acro, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM curated WHERE d_uni_acro IS NOT NULL AND proj_rcn IN (SELECT proj_rcn FROM curated WHERE d_uni_acro IN ('HBU', 'TLU')) GROUP BY 1, 2

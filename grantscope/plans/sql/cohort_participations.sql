SELECT framework, d_uni_acro, count(*) AS n FROM curated WHERE d_uni = 'Y' GROUP BY 1, 2

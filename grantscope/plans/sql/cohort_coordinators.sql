SELECT framework, d_uni_acro, count(*) AS n FROM curated WHERE d_uni = 'Y' AND role = 'coordinator' GROUP BY 1, 2

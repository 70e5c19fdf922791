SELECT m.d_uni_acro, p.country, p.city, count(DISTINCT p.part_id) AS n_orgs, count(DISTINCT p.proj_rcn) AS n_projects
FROM (SELECT DISTINCT d_uni_acro, proj_rcn FROM curated WHERE d_uni_acro IS NOT NULL) m
JOIN curated p ON p.proj_rcn = m.proj_rcn AND p.d_uni_acro IS DISTINCT FROM m.d_uni_acro
GROUP BY 1, 2, 3

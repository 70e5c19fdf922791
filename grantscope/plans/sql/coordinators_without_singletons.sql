sizes AS (SELECT proj_rcn, count(DISTINCT part_id) AS k FROM curated GROUP BY 1)
SELECT framework, d_uni_acro, count(*) AS n FROM curated JOIN sizes USING (proj_rcn)
WHERE d_uni = 'Y' AND role = 'coordinator' AND k >= 2 GROUP BY 1, 2

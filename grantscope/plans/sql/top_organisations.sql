o AS (SELECT part_id, count(DISTINCT proj_rcn) AS n_projects, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM curated GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_projects DESC, part_id) AS INTEGER) AS rank, part_id, n_projects, total_contr
FROM o ORDER BY n_projects DESC, part_id LIMIT 20

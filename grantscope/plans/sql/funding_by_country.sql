SELECT framework, country, count(*) AS n, count(DISTINCT part_id) AS n_orgs, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM curated GROUP BY 1, 2

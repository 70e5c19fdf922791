cf AS (SELECT framework, d_uni_acro, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM curated WHERE d_uni = 'Y' GROUP BY 1, 2),
pa AS (SELECT *, CAST(avg(total_contr) OVER (PARTITION BY framework) AS DOUBLE) AS peer_avg FROM cf)
SELECT framework, d_uni_acro, total_contr, peer_avg,
  CASE WHEN peer_avg <> 0 THEN CAST(total_contr AS DOUBLE) / peer_avg END AS ratio_to_peers FROM pa

days AS (SELECT country, d_uni_acro, proj_rcn, CAST(ec_contr AS DOUBLE) / (end_date - start_date + 1) AS contr,
  CAST(year(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))) AS INT) AS year FROM curated WHERE start_date <= end_date),
parts AS (SELECT year, country, d_uni_acro, proj_rcn, contr FROM days
  UNION ALL SELECT NULL, country, d_uni_acro, proj_rcn, ec_contr FROM curated WHERE (start_date <= end_date) IS NOT TRUE)
SELECT year, country, d_uni_acro, fsum(contr) AS contr, count(DISTINCT proj_rcn) AS n_projects FROM parts GROUP BY 1, 2, 3

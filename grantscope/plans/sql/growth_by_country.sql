g AS (SELECT country, CAST(sum(ec_contr) FILTER (WHERE framework = 'FP7') AS DECIMAL(28,2)) AS fp7_contr,
  CAST(sum(ec_contr) FILTER (WHERE framework = 'H2020') AS DECIMAL(28,2)) AS h2020_contr FROM curated GROUP BY 1)
SELECT *, CASE WHEN fp7_contr <> 0 THEN CAST(h2020_contr AS DOUBLE) / CAST(fp7_contr AS DOUBLE) - 1 END AS growth FROM g

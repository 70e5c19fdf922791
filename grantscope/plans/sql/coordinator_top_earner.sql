t AS (SELECT proj_rcn, min(framework) AS framework, max(ec_contr) FILTER (WHERE role = 'coordinator') AS coord_contr,
  max(ec_contr) AS max_contr FROM curated GROUP BY 1)
SELECT proj_rcn, framework, coord_contr, max_contr, coord_contr = max_contr AS coordinator_is_top FROM t WHERE coord_contr IS NOT NULL

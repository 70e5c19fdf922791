numbered AS (SELECT row_number() OVER () AS id, framework, ec_contr,
  list_distinct(list_filter(list_transform(string_split(programme, ';'), lambda x: trim(x)), lambda x: x <> '')) AS codes FROM curated WHERE programme IS NOT NULL),
old AS (SELECT code, sum(ec_contr) AS contr FROM (SELECT ec_contr, unnest(codes) AS code FROM numbered WHERE framework = 'FP7') GROUP BY 1),
new AS (SELECT fp7_code, sum(ec_contr) AS contr FROM (
  SELECT DISTINCT s.fp7_code, n.id, n.ec_contr FROM numbered n JOIN programme_successors s ON list_contains(n.codes, s.h2020_code) WHERE n.framework = 'H2020') GROUP BY 1)
SELECT old.code AS programme_code, CAST(old.contr AS DECIMAL(28,2)) AS fp7_contr, CAST(new.contr AS DECIMAL(28,2)) AS h2020_contr,
  CASE WHEN old.contr <> 0 THEN CAST(new.contr AS DOUBLE) / CAST(old.contr AS DOUBLE) - 1 END AS growth
FROM old LEFT JOIN new ON old.code = new.fp7_code

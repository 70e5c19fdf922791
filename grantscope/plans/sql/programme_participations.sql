e AS (SELECT framework, ec_contr, unnest(list_distinct(list_filter(list_transform(string_split(programme, ';'), lambda x: trim(x)), lambda x: x <> ''))) AS programme_code
  FROM curated WHERE programme IS NOT NULL)
SELECT framework, programme_code, count(*) AS n, CAST(sum(ec_contr) AS DECIMAL(28,2)) AS total_contr FROM e GROUP BY 1, 2

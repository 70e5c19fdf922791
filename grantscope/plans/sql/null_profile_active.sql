SELECT 'framework' AS column_name, count(*) FILTER (WHERE "framework" IS NULL) AS n_null FROM active
UNION ALL SELECT 'proj_rcn' AS column_name, count(*) FILTER (WHERE "proj_rcn" IS NULL) AS n_null FROM active
UNION ALL SELECT 'proj_id' AS column_name, count(*) FILTER (WHERE "proj_id" IS NULL) AS n_null FROM active
UNION ALL SELECT 'acronym' AS column_name, count(*) FILTER (WHERE "acronym" IS NULL) AS n_null FROM active
UNION ALL SELECT 'status' AS column_name, count(*) FILTER (WHERE "status" IS NULL) AS n_null FROM active
UNION ALL SELECT 'programme' AS column_name, count(*) FILTER (WHERE "programme" IS NULL) AS n_null FROM active
UNION ALL SELECT 'topics' AS column_name, count(*) FILTER (WHERE "topics" IS NULL) AS n_null FROM active
UNION ALL SELECT 'title' AS column_name, count(*) FILTER (WHERE "title" IS NULL) AS n_null FROM active
UNION ALL SELECT 'start_date' AS column_name, count(*) FILTER (WHERE "start_date" IS NULL) AS n_null FROM active
UNION ALL SELECT 'end_date' AS column_name, count(*) FILTER (WHERE "end_date" IS NULL) AS n_null FROM active
UNION ALL SELECT 'total_cost' AS column_name, count(*) FILTER (WHERE "total_cost" IS NULL) AS n_null FROM active
UNION ALL SELECT 'ec_max_contr' AS column_name, count(*) FILTER (WHERE "ec_max_contr" IS NULL) AS n_null FROM active
UNION ALL SELECT 'call' AS column_name, count(*) FILTER (WHERE "call" IS NULL) AS n_null FROM active
UNION ALL SELECT 'funding_scheme' AS column_name, count(*) FILTER (WHERE "funding_scheme" IS NULL) AS n_null FROM active
UNION ALL SELECT 'part_id' AS column_name, count(*) FILTER (WHERE "part_id" IS NULL) AS n_null FROM active
UNION ALL SELECT 'role' AS column_name, count(*) FILTER (WHERE "role" IS NULL) AS n_null FROM active
UNION ALL SELECT 'name' AS column_name, count(*) FILTER (WHERE "name" IS NULL) AS n_null FROM active
UNION ALL SELECT 'short_name' AS column_name, count(*) FILTER (WHERE "short_name" IS NULL) AS n_null FROM active
UNION ALL SELECT 'activity_type' AS column_name, count(*) FILTER (WHERE "activity_type" IS NULL) AS n_null FROM active
UNION ALL SELECT 'end_of_part' AS column_name, count(*) FILTER (WHERE "end_of_part" IS NULL) AS n_null FROM active
UNION ALL SELECT 'ec_contr' AS column_name, count(*) FILTER (WHERE "ec_contr" IS NULL) AS n_null FROM active
UNION ALL SELECT 'country' AS column_name, count(*) FILTER (WHERE "country" IS NULL) AS n_null FROM active
UNION ALL SELECT 'city' AS column_name, count(*) FILTER (WHERE "city" IS NULL) AS n_null FROM active

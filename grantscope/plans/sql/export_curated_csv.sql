SELECT coalesce(CAST("framework" AS VARCHAR), 'NA') AS "framework",
       coalesce(CAST("proj_rcn" AS VARCHAR), 'NA') AS "proj_rcn",
       coalesce(CAST("proj_id" AS VARCHAR), 'NA') AS "proj_id",
       coalesce(CAST("acronym" AS VARCHAR), 'NA') AS "acronym",
       coalesce(CAST("status" AS VARCHAR), 'NA') AS "status",
       coalesce(CAST("programme" AS VARCHAR), 'NA') AS "programme",
       coalesce(CAST("topics" AS VARCHAR), 'NA') AS "topics",
       coalesce(CAST("title" AS VARCHAR), 'NA') AS "title",
       coalesce(CAST("start_date" AS VARCHAR), 'NA') AS "start_date",
       coalesce(CAST("end_date" AS VARCHAR), 'NA') AS "end_date",
       coalesce(replace(CAST("total_cost" AS VARCHAR), '.', ','), 'NA') AS "total_cost",
       coalesce(replace(CAST("ec_max_contr" AS VARCHAR), '.', ','), 'NA') AS "ec_max_contr",
       coalesce(CAST("call" AS VARCHAR), 'NA') AS "call",
       coalesce(CAST("funding_scheme" AS VARCHAR), 'NA') AS "funding_scheme",
       coalesce(CAST("part_id" AS VARCHAR), 'NA') AS "part_id",
       coalesce(CAST("role" AS VARCHAR), 'NA') AS "role",
       coalesce(CAST("name" AS VARCHAR), 'NA') AS "name",
       coalesce(CAST("short_name" AS VARCHAR), 'NA') AS "short_name",
       coalesce(CAST("activity_type" AS VARCHAR), 'NA') AS "activity_type",
       coalesce(CASE WHEN "end_of_part" THEN 'TRUE' WHEN NOT "end_of_part" THEN 'FALSE' END, 'NA') AS "end_of_part",
       coalesce(replace(CAST("ec_contr" AS VARCHAR), '.', ','), 'NA') AS "ec_contr",
       coalesce(CAST("country" AS VARCHAR), 'NA') AS "country",
       coalesce(CAST("city" AS VARCHAR), 'NA') AS "city",
       coalesce(CAST("d_uni_acro" AS VARCHAR), 'NA') AS "d_uni_acro",
       coalesce(CAST("d_uni" AS VARCHAR), 'NA') AS "d_uni"
FROM curated

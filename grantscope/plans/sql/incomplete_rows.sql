SELECT * FROM active WHERE "framework" IS NULL OR "proj_rcn" IS NULL OR "proj_id" IS NULL OR "acronym" IS NULL OR "status" IS NULL OR "programme" IS NULL OR "topics" IS NULL OR "title" IS NULL OR "start_date" IS NULL OR "end_date" IS NULL OR "total_cost" IS NULL OR "ec_max_contr" IS NULL OR "call" IS NULL OR "funding_scheme" IS NULL OR "part_id" IS NULL OR "role" IS NULL OR "name" IS NULL OR "short_name" IS NULL OR "activity_type" IS NULL OR "end_of_part" IS NULL OR "country" IS NULL OR "city" IS NULL

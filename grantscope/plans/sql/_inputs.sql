-- Typed exports, participation tables and the curated table, for the reference statements.
proj_text AS (
  SELECT *,
    trim(framework_programme, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_framework,
    trim(acronym, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_acronym,
    trim(status, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_status,
    trim(programme, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_programme,
    trim(topics, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_topics,
    trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_title,
    trim("call", ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_call,
    trim(funding_scheme, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_scheme,
    replace(replace(trim(total_cost, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.') AS n_total,
    replace(replace(trim(ec_max_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.') AS n_max
  FROM proj_export
),
projects AS (
  SELECT
    CASE WHEN t_framework NOT IN ('', 'NA') THEN t_framework END AS framework,
    rcn AS proj_rcn, id AS proj_id,
    CASE WHEN t_acronym NOT IN ('', 'NA') THEN t_acronym END AS acronym,
    CASE WHEN t_status NOT IN ('', 'NA') THEN t_status END AS status,
    CASE WHEN t_programme NOT IN ('', 'NA') THEN t_programme END AS programme,
    CASE WHEN t_topics NOT IN ('', 'NA') THEN t_topics END AS topics,
    CASE WHEN t_title NOT IN ('', 'NA') THEN t_title END AS title,
    start_date, end_date,
    CASE WHEN regexp_full_match(n_total, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(n_total AS DECIMAL(18,2)) END AS total_cost,
    CASE WHEN regexp_full_match(n_max, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(n_max AS DECIMAL(18,2)) END AS ec_max_contr,
    CASE WHEN t_call NOT IN ('', 'NA') THEN t_call END AS "call",
    CASE WHEN t_scheme NOT IN ('', 'NA') THEN t_scheme END AS funding_scheme,
    content_update
  FROM proj_text
),
newest_projects AS (
  -- One row per project: newest content_update first; rows tied on it are ordered by the
  -- remaining columns in table order, largest first and missing values lowest.
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY proj_rcn
      ORDER BY content_update DESC NULLS LAST, framework DESC NULLS LAST, proj_id DESC NULLS LAST,
        acronym DESC NULLS LAST, status DESC NULLS LAST, programme DESC NULLS LAST,
        topics DESC NULLS LAST, title DESC NULLS LAST, start_date DESC NULLS LAST,
        end_date DESC NULLS LAST, total_cost DESC NULLS LAST, ec_max_contr DESC NULLS LAST,
        "call" DESC NULLS LAST, funding_scheme DESC NULLS LAST
    ) AS rn FROM projects
  ) WHERE rn = 1
),
part_text AS (
  SELECT *,
    trim(role, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_role,
    trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_name,
    trim(short_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_short,
    trim(activity_type, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_activity,
    trim(country, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_country,
    trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t_city,
    replace(replace(trim(ec_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.') AS n_contr
  FROM org_export
),
participants AS (
  SELECT framework, project_rcn AS proj_rcn, org_id AS part_id,
    NULLIF(t_role, '') AS role, NULLIF(t_name, '') AS name, NULLIF(t_short, '') AS short_name,
    NULLIF(t_activity, '') AS activity_type, end_of_participation AS end_of_part,
    CASE WHEN regexp_full_match(n_contr, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(n_contr AS DECIMAL(18,2)) END AS ec_contr,
    NULLIF(t_country, '') AS country, NULLIF(t_city, '') AS city
  FROM part_text
),
live_participants AS (
  SELECT DISTINCT * FROM participants WHERE framework = 'FP7' AND end_of_part = false
  UNION ALL
  SELECT * FROM participants WHERE framework <> 'FP7' AND end_of_part = false
),
raw AS (
  SELECT p.framework, p.proj_rcn, p.proj_id, p.acronym, p.status, p.programme, p.topics, p.title,
         p.start_date, p.end_date, p.total_cost, p.ec_max_contr, p."call", p.funding_scheme,
         o.part_id, o.role, o.name, o.short_name, o.activity_type, o.end_of_part, o.ec_contr, o.country, o.city
  FROM projects p JOIN participants o ON p.framework = o.framework AND p.proj_rcn = o.proj_rcn
),
active AS (
  SELECT p.framework, p.proj_rcn, p.proj_id, p.acronym, p.status, p.programme, p.topics, p.title,
         p.start_date, p.end_date, p.total_cost, p.ec_max_contr, p."call", p.funding_scheme,
         o.part_id, o.role, o.name, o.short_name, o.activity_type, o.end_of_part, o.ec_contr, o.country, o.city
  FROM projects p JOIN live_participants o ON p.framework = o.framework AND p.proj_rcn = o.proj_rcn
),
cohort AS (SELECT DISTINCT part_id AS c_id, acro FROM cohort_members),
curated AS (
  SELECT a.framework, a.proj_rcn, a.proj_id, a.acronym,
    CASE a.status WHEN 'ONG' THEN 'SIGNED' WHEN 'CLO' THEN 'CLOSED' WHEN 'CAN' THEN 'TERMINATED' ELSE a.status END AS status,
    a.programme, a.topics, a.title, a.start_date, a.end_date, a.total_cost, a.ec_max_contr, a."call", a.funding_scheme,
    a.part_id, a.role, a.name, a.short_name, a.activity_type, a.end_of_part, a.ec_contr,
    CASE WHEN lower(a.city) IN ('skopje', 'bitola') THEN 'MK' ELSE a.country END AS country,
    lower(a.city) AS city,
    c.acro AS d_uni_acro,
    CASE WHEN c.acro IS NOT NULL THEN 'Y' ELSE 'N' END AS d_uni
  FROM active a LEFT JOIN cohort c ON a.part_id = c.c_id
  WHERE a.part_id IS NOT NULL
)

SELECT o.proj_rcn, a.canonical_id AS part_id,
  CASE WHEN bool_or(o.role = 'coordinator') THEN 'coordinator' WHEN count(*) FILTER (WHERE o.role IS NULL) > 0 THEN NULL ELSE 'participant' END AS role,
  CAST(CASE WHEN count(o.ec_contr) = count(*) THEN sum(o.ec_contr) END AS DECIMAL(28,2)) AS ec_contr
FROM participants o JOIN entity_aliases a ON o.part_id = a.part_id WHERE o.framework = 'H2020' GROUP BY 1, 2

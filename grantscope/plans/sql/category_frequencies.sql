b AS (SELECT * FROM active WHERE part_id IS NOT NULL)
SELECT 'framework' AS grouping, framework, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS role, CAST(NULL AS VARCHAR) AS activity_type, count(*) AS n FROM b GROUP BY framework
UNION ALL SELECT 'framework,status', framework, status, NULL, NULL, count(*) FROM b GROUP BY framework, status
UNION ALL SELECT 'framework,role', framework, NULL, role, NULL, count(*) FROM b GROUP BY framework, role
UNION ALL SELECT 'activity_type', NULL, NULL, NULL, activity_type, count(*) FROM b GROUP BY activity_type

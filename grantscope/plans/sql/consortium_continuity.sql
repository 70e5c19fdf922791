m AS (SELECT framework, proj_rcn, part_id, coalesce(bool_or(role = 'coordinator'), false) AS leads FROM curated WHERE part_id IS NOT NULL GROUP BY ALL),
sizes AS (SELECT framework, proj_rcn, count(*) AS n FROM m GROUP BY ALL),
shared AS (
    SELECT a.proj_rcn AS fp7_rcn, b.proj_rcn AS h2020_rcn, count(*) AS n_shared, bool_or(a.leads AND b.leads) AS same_coordinator
    FROM m a JOIN m b ON a.part_id = b.part_id AND a.framework = 'FP7' AND b.framework = 'H2020' GROUP BY 1, 2
)
SELECT fp7_rcn, h2020_rcn, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity, same_coordinator
FROM shared JOIN sizes a ON a.framework = 'FP7' AND a.proj_rcn = fp7_rcn JOIN sizes b ON b.framework = 'H2020' AND b.proj_rcn = h2020_rcn
WHERE n_shared >= 2 AND 2 * n_shared >= a.n + b.n - n_shared

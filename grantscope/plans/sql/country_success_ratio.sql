u AS (SELECT country, part_id, count(DISTINCT proj_rcn) AS n_projects FROM curated
  WHERE activity_type = 'HES' AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank, sum(n_projects) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  sum(n_projects) OVER (PARTITION BY country) AS total FROM u WINDOW w AS (PARTITION BY country ORDER BY n_projects DESC, part_id)),
core AS (SELECT country, count(*) AS n FROM r WHERE CAST(cum - n_projects AS DOUBLE) / total < 0.8 GROUP BY 1)
SELECT c.country, core.n AS n_universities, count(DISTINCT proj_rcn) AS n_projects, count(DISTINCT proj_rcn) FILTER (role = 'coordinator') AS n_coordinated,
  count(DISTINCT proj_rcn) / core.n AS projects_per_university, count(DISTINCT proj_rcn) FILTER (role = 'coordinator') / core.n AS coordinated_per_university
FROM curated c JOIN core ON c.country = core.country GROUP BY 1, 2

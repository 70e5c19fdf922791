u AS (SELECT country, part_id, count(DISTINCT proj_rcn) AS n_projects FROM curated
  WHERE activity_type = 'HES' AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS rank, sum(n_projects) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
  sum(n_projects) OVER (PARTITION BY country) AS total FROM u WINDOW w AS (PARTITION BY country ORDER BY n_projects DESC, part_id))
SELECT country, part_id, n_projects, rank, CAST(cum AS DOUBLE) / total AS cum_share FROM r
WHERE CAST(cum - n_projects AS DOUBLE) / total < 0.8

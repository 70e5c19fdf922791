SELECT framework, country, count(*) AS n_rows, count(*) FILTER (WHERE role = 'coordinator') AS n_coordinator,
  CAST(count(*) FILTER (WHERE role = 'coordinator') AS DOUBLE) / count(*) AS coordinator_share
FROM curated GROUP BY 1, 2

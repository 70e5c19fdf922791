SELECT part_id, count(*) AS n_rows, count(*) FILTER (WHERE role = 'coordinator') AS n_coordinator,
  count(*) FILTER (WHERE end_of_part) AS n_ended,
  CAST(count(*) FILTER (WHERE role = 'coordinator') AS DOUBLE) / count(*) AS coordination_rate,
  CAST(count(*) FILTER (WHERE end_of_part) AS DOUBLE) / count(*) AS withdrawal_rate
FROM raw WHERE part_id IS NOT NULL GROUP BY 1

SELECT CAST(content_update AS DATE) AS day, count(*) AS n_rows, count(DISTINCT rcn) AS n_projects FROM proj_export GROUP BY 1

v AS (SELECT DISTINCT * FROM projects)
SELECT v.*, (SELECT min(l.content_update) FROM projects l WHERE l.proj_rcn = v.proj_rcn AND l.content_update > v.content_update) AS valid_to,
  NOT EXISTS (SELECT 1 FROM projects l WHERE l.proj_rcn = v.proj_rcn AND l.content_update > v.content_update) AS is_current
FROM v

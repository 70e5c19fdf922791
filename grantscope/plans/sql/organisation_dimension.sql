placed AS (SELECT * EXCLUDE (country, city), lower(city) AS city, CASE WHEN lower(city) IN ('skopje', 'bitola') THEN 'MK' ELSE country END AS country
  FROM participants WHERE part_id IS NOT NULL),
counted AS (UNPIVOT (SELECT DISTINCT part_id, proj_rcn, name, short_name, activity_type, country, city FROM placed)
  ON name, short_name, activity_type, country, city INTO NAME attribute VALUE v),
best AS (SELECT part_id, attribute, v FROM (SELECT part_id, attribute, v, count(DISTINCT proj_rcn) AS n FROM counted GROUP BY 1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY part_id, attribute ORDER BY n DESC, v) = 1),
wide AS (SELECT o.part_id, max(v) FILTER (attribute = 'name') AS name, max(v) FILTER (attribute = 'short_name') AS short_name,
  max(v) FILTER (attribute = 'activity_type') AS activity_type, max(v) FILTER (attribute = 'country') AS country, max(v) FILTER (attribute = 'city') AS city
  FROM (SELECT DISTINCT part_id FROM placed) o LEFT JOIN best ON o.part_id = best.part_id GROUP BY 1)
SELECT w.part_id, coalesce(a.canonical_id, w.part_id) AS canonical_id, coalesce(short_name, name, CAST(w.part_id AS VARCHAR)) AS label,
  name, short_name, activity_type, country, city FROM wide w LEFT JOIN entity_aliases a ON w.part_id = a.part_id

named AS (SELECT org_id, country, lower(trim(city, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS town,
  list_distinct(regexp_extract_all(upper(legal_name), '[\p{L}\p{Nd}]+')) AS words FROM org_register),
pairs AS (SELECT a.org_id AS a, b.org_id AS b, len(list_intersect(a.words, b.words)) AS common, len(list_distinct(list_concat(a.words, b.words))) AS total
  FROM named a JOIN named b ON a.country = b.country AND a.town = b.town AND a.org_id < b.org_id WHERE len(a.words) > 0 AND len(b.words) > 0)
SELECT CAST(10 * common // total AS INT) AS level, count(*) AS n_pairs, count(*) FILTER (x.org_id IS NOT NULL AND y.org_id IS NOT NULL) AS n_judged,
  count(*) FILTER (x.canonical_id = y.canonical_id) AS n_confirmed,
  count(*) FILTER (x.canonical_id = y.canonical_id) / nullif(count(*) FILTER (x.org_id IS NOT NULL AND y.org_id IS NOT NULL), 0) AS precision
FROM pairs LEFT JOIN known_aliases x ON a = x.org_id LEFT JOIN known_aliases y ON b = y.org_id WHERE 2 * common >= total GROUP BY 1

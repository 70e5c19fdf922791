m AS (SELECT DISTINCT proj_rcn, part_id FROM curated WHERE part_id IS NOT NULL),
links AS (SELECT DISTINCT a.part_id AS org, b.part_id AS other FROM m a JOIN m b ON a.proj_rcn = b.proj_rcn AND a.part_id <> b.part_id),
own AS (SELECT DISTINCT d_uni_acro, part_id FROM curated WHERE d_uni_acro IS NOT NULL AND part_id IS NOT NULL),
partners AS (SELECT DISTINCT d_uni_acro, other AS part_id FROM own JOIN links ON org = part_id EXCEPT SELECT * FROM own),
common AS (SELECT d_uni_acro, other AS part_id, count(*) AS n_common FROM partners JOIN links ON org = part_id GROUP BY ALL),
fresh AS (SELECT * FROM common WHERE (d_uni_acro, part_id) NOT IN (SELECT (d_uni_acro, part_id) FROM own UNION ALL SELECT (d_uni_acro, part_id) FROM partners))
SELECT d_uni_acro, row_number() OVER (PARTITION BY d_uni_acro ORDER BY n_common DESC, part_id) AS rank, part_id, n_common
FROM fresh QUALIFY rank <= 10

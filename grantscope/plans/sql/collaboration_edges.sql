m AS (SELECT DISTINCT proj_rcn, part_id FROM curated)
SELECT a.part_id AS org_a, b.part_id AS org_b, count(*) AS n_projects FROM m a JOIN m b ON a.proj_rcn = b.proj_rcn AND a.part_id < b.part_id GROUP BY 1, 2

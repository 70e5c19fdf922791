SELECT framework, d_uni_acro, count(DISTINCT (proj_rcn, coalesce(a.canonical_id, c.part_id))) AS n
FROM curated c LEFT JOIN entity_aliases a ON c.part_id = a.part_id
WHERE d_uni = 'Y' GROUP BY 1, 2

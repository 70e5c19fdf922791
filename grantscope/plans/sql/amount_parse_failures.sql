SELECT 'proj_export' AS source_table, rcn AS rcn, 'total_cost' AS column_name, total_cost AS raw_text FROM proj_export WHERE total_cost IS NOT NULL AND trim(total_cost, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') AND NOT regexp_full_match(replace(replace(trim(total_cost, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL SELECT 'proj_export' AS source_table, rcn AS rcn, 'ec_max_contribution' AS column_name, ec_max_contribution AS raw_text FROM proj_export WHERE ec_max_contribution IS NOT NULL AND trim(ec_max_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') AND NOT regexp_full_match(replace(replace(trim(ec_max_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL SELECT 'org_export' AS source_table, project_rcn AS rcn, 'ec_contribution' AS column_name, ec_contribution AS raw_text FROM org_export WHERE ec_contribution IS NOT NULL AND trim(ec_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('') AND NOT regexp_full_match(replace(replace(trim(ec_contribution, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '.', ''), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')

SELECT framework, project_rcn, org_id, role, name, short_name, activity_type, end_of_participation, ec_contribution, country, city, contact_type, count(*) AS n FROM org_export GROUP BY ALL HAVING count(*) > 1

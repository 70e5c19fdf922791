SELECT * FROM participants o WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.framework = o.framework AND p.proj_rcn = o.proj_rcn)

SELECT DISTINCT framework, proj_rcn FROM projects p WHERE NOT EXISTS (SELECT 1 FROM participants o WHERE p.framework = o.framework AND p.proj_rcn = o.proj_rcn)

SELECT proj_rcn, count(*) AS n_rows FROM projects GROUP BY 1 HAVING count(*) FILTER (WHERE framework = 'FP7') > 0 AND count(*) FILTER (WHERE framework = 'H2020') > 0

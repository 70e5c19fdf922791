SELECT * FROM curated WHERE len(list_filter(string_split(programme, ';'), lambda x:
  (framework = 'FP7' AND trim(x) IN ('FP7-HEALTH', 'FP7-TRANSPORT', 'FP7-SSH', 'FP7-SECURITY', 'FP7-IDEAS-ERC', 'FP7-PEOPLE', 'FP7-SIS', 'FP7-COH'))
  OR (framework = 'H2020' AND regexp_matches(trim(x), '^H2020-EU\.(1|3\.1|3\.4|3\.6|3\.7|5)\.')))) > 0

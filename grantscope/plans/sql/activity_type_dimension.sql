SELECT * FROM (SELECT CASE WHEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS code, CASE WHEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS title, CASE WHEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS language FROM activity_types) WHERE language = 'en'

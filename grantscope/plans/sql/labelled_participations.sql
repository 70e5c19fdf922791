act_t AS (SELECT code, min(title) AS activity_title FROM (SELECT * FROM (SELECT CASE WHEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS code, CASE WHEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS title, CASE WHEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS language FROM activity_types) WHERE language = 'en') WHERE code IS NOT NULL GROUP BY 1),
cn AS (SELECT eu_code, min(name) AS country_name FROM (SELECT coalesce(trim(eu_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS eu_code, coalesce(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS name, coalesce(trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS language FROM country_codes) WHERE language = 'en' GROUP BY 1),
fs AS (SELECT code, min(title) AS scheme_title FROM (SELECT * FROM (SELECT CASE WHEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS code, CASE WHEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(title, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS title, CASE WHEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) NOT IN ('', 'NA') THEN trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS language FROM funding_schemes) WHERE language = 'en') WHERE code IS NOT NULL GROUP BY 1)
SELECT c.*, act_t.activity_title, cn.country_name, fs.scheme_title FROM curated c
LEFT JOIN act_t ON c.activity_type = act_t.code LEFT JOIN cn ON c.country = cn.eu_code LEFT JOIN fs ON c.funding_scheme = fs.code

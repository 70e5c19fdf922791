cc AS (SELECT coalesce(trim(eu_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS eu_code, coalesce(trim(iso_code, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS iso_code,
  coalesce(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS name, coalesce(trim(language, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS language FROM country_codes)
SELECT * FROM cc WHERE language = 'en'

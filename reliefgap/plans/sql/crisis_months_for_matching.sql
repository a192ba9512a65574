-- Normalised crisis-months 2022-2026 without scope, level or severity filters.
WITH n AS (
  SELECT *,
    regexp_replace(iso3, '^\s+|\s+$', '', 'g') AS iso3_t,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country_t,
    coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
    coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS m
  FROM (SELECT DISTINCT * FROM severity_feed))
SELECT crisis_id, CAST(y AS INTEGER) AS crisis_year, CAST(m AS INTEGER) AS crisis_month,
  upper(regexp_replace(CASE WHEN iso3_t LIKE '[%' AND json_valid(iso3_t)
       THEN json_extract_string(iso3_t, '$[0]') ELSE iso3_t END, '^\s+|\s+$', '', 'g')) AS iso3,
  CASE WHEN country_t LIKE '[%' AND json_valid(country_t)
       THEN json_extract_string(country_t, '$[0]') ELSE country_t END AS country,
  crisis_name, inform_severity_index, people_in_need
FROM n WHERE y BETWEEN 2022 AND 2026

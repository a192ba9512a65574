-- Country-level, individual crisis-months with a severity score, 2022-2026.
WITH n AS (
  SELECT *,
    regexp_replace(iso3, '^\s+|\s+$', '', 'g') AS iso3_t,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country_t,
    coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
    coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS m
  FROM (SELECT DISTINCT * FROM severity_feed))
SELECT crisis_id,
  upper(regexp_replace(CASE WHEN iso3_t LIKE '[%' AND json_valid(iso3_t)
       THEN json_extract_string(iso3_t, '$[0]') ELSE iso3_t END, '^\s+|\s+$', '', 'g')) AS iso3,
  CASE WHEN country_t LIKE '[%' AND json_valid(country_t)
       THEN json_extract_string(country_t, '$[0]') ELSE country_t END AS country_name,
  crisis_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
  inform_severity_index AS acaps_severity, inform_severity_category AS severity_class
FROM n
WHERE y BETWEEN 2022 AND 2026
  AND lower(regexp_replace(regional_or_country, '^\s+|\s+$', '', 'g')) = 'country'
  AND regexp_replace(individual_aggregated, '^\s+|\s+$', '', 'g') = 'Individual'
  AND inform_severity_index IS NOT NULL

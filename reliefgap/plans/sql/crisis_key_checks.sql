-- Repeated crisis-month keys, multi-country crises and crowded country-months.
WITH n AS (
  SELECT *,
    regexp_replace(iso3, '^\s+|\s+$', '', 'g') AS iso3_t,
    coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
    coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS m
  FROM (SELECT DISTINCT * FROM severity_feed)),
cm AS (
  SELECT crisis_id, CAST(y AS INTEGER) AS crisis_year, CAST(m AS INTEGER) AS crisis_month,
    upper(regexp_replace(CASE WHEN iso3_t LIKE '[%' AND json_valid(iso3_t)
         THEN json_extract_string(iso3_t, '$[0]') ELSE iso3_t END, '^\s+|\s+$', '', 'g')) AS iso3
  FROM n WHERE y BETWEEN 2022 AND 2026 AND crisis_id IS NOT NULL)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM cm GROUP BY crisis_id, crisis_year, crisis_month HAVING count(*) > 1)) AS duplicate_keys,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM cm WHERE iso3 IS NOT NULL GROUP BY crisis_id HAVING count(DISTINCT iso3) > 1)) AS multi_country_crises,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM cm GROUP BY iso3, crisis_year, crisis_month HAVING count(DISTINCT crisis_id) > 8)) AS country_months_over_8,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM cm GROUP BY iso3, crisis_year, crisis_month HAVING count(DISTINCT crisis_id) > 30)) AS country_months_over_30

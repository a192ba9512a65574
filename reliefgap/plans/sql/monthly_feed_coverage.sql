-- Year-by-month counts of crisis-months, empty months and countries per year.
WITH m AS (
  SELECT coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
         coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS mo,
         upper(regexp_replace(CASE WHEN regexp_replace(iso3, '^\s+|\s+$', '', 'g') LIKE '[%'
                  AND json_valid(regexp_replace(iso3, '^\s+|\s+$', '', 'g'))
              THEN json_extract_string(regexp_replace(iso3, '^\s+|\s+$', '', 'g'), '$[0]')
              ELSE regexp_replace(iso3, '^\s+|\s+$', '', 'g') END, '^\s+|\s+$', '', 'g')) AS iso3
  FROM (SELECT DISTINCT * FROM severity_feed)),
k AS (SELECT * FROM m WHERE y BETWEEN 2022 AND 2026),
g AS (
  SELECT CAST(y AS INTEGER) AS crisis_year,
    CAST(count(*) FILTER (WHERE mo = 1) AS BIGINT) AS m01, CAST(count(*) FILTER (WHERE mo = 2) AS BIGINT) AS m02,
    CAST(count(*) FILTER (WHERE mo = 3) AS BIGINT) AS m03, CAST(count(*) FILTER (WHERE mo = 4) AS BIGINT) AS m04,
    CAST(count(*) FILTER (WHERE mo = 5) AS BIGINT) AS m05, CAST(count(*) FILTER (WHERE mo = 6) AS BIGINT) AS m06,
    CAST(count(*) FILTER (WHERE mo = 7) AS BIGINT) AS m07, CAST(count(*) FILTER (WHERE mo = 8) AS BIGINT) AS m08,
    CAST(count(*) FILTER (WHERE mo = 9) AS BIGINT) AS m09, CAST(count(*) FILTER (WHERE mo = 10) AS BIGINT) AS m10,
    CAST(count(*) FILTER (WHERE mo = 11) AS BIGINT) AS m11, CAST(count(*) FILTER (WHERE mo = 12) AS BIGINT) AS m12,
    CAST(count(DISTINCT iso3) AS BIGINT) AS countries
  FROM k GROUP BY 1)
SELECT crisis_year, m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12,
  CAST((m01 = 0)::INT + (m02 = 0)::INT + (m03 = 0)::INT + (m04 = 0)::INT + (m05 = 0)::INT + (m06 = 0)::INT
     + (m07 = 0)::INT + (m08 = 0)::INT + (m09 = 0)::INT + (m10 = 0)::INT + (m11 = 0)::INT + (m12 = 0)::INT AS INTEGER) AS empty_months,
  countries
FROM g

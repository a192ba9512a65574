-- People affected per plan, country and month and funding per affected person
-- (reads covering_plans, population_filled and impact_by_month).
WITH j AS (
  SELECT c.*, p.population, i.percent_affected_pop,
    CASE WHEN i.percent_affected_pop >= 100 THEN CAST(p.population AS DOUBLE)
         ELSE i.percent_affected_pop / 100 * p.population END AS total_affected
  FROM covering_plans c
  LEFT JOIN population_filled p ON p.year = c.crisis_year AND p.iso3 = c.iso3
  LEFT JOIN impact_by_month i ON i.year_month = printf('%04d-%02d', c.crisis_year, c.crisis_month)
                             AND i.crisis_id = c.crisis_id),
g AS (
  SELECT hrp_code, iso3, crisis_year, crisis_month, CAST(count(*) AS BIGINT) AS crisis_count,
    CASE WHEN bool_or(coalesce(percent_affected_pop >= 100, false)) THEN CAST(max(population) AS DOUBLE)
         ELSE sum(total_affected) END AS total_affected,
    max(funding) AS funding
  FROM j GROUP BY 1, 2, 3, 4)
SELECT hrp_code, iso3, crisis_year, crisis_month, crisis_count, total_affected, funding,
  CASE WHEN total_affected <> 0 THEN funding / total_affected END AS funding_per_affected
FROM g

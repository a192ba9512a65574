-- People in need and targeted by province (reads needs_rows).
WITH rows AS (SELECT *, location_code AS iso3, upper(regexp_replace(admin1_code, '^\s+|\s+$', '', 'g')) AS province FROM needs_rows
  WHERE year BETWEEN 2022 AND 2026 AND sector_code = 'Intersectoral' AND admin_level >= 1 AND population IS NOT NULL),
newest AS (SELECT * FROM rows WHERE province <> ''
  QUALIFY rank() OVER (PARTITION BY iso3, province, year, population_status ORDER BY reference_period_start DESC, admin_level) = 1),
sums AS (SELECT iso3, province, year, sum(population) FILTER (population_status = 'INN') AS need,
    coalesce(sum(population) FILTER (population_status = 'TGT'), 0) AS target FROM newest GROUP BY ALL),
found AS (SELECT *, sum(need) OVER w AS all_need, sum(target) OVER w AS all_target FROM sums WHERE need IS NOT NULL WINDOW w AS (PARTITION BY iso3, year))
SELECT iso3, province AS admin1_code, year, CAST(need AS BIGINT) AS people_in_need, CAST(target AS BIGINT) AS people_targeted,
  CAST(greatest(need - target, 0) AS BIGINT) AS people_untargeted, CASE WHEN need = 0 THEN 0.0 ELSE least(target / need, 1.0) END AS coverage_ratio,
  CASE WHEN all_need = 0 THEN 0.0 ELSE least(all_target / all_need, 1.0) END AS country_coverage_ratio,
  CASE WHEN all_need = 0 THEN 0.0 ELSE need / all_need END AS need_share
FROM found

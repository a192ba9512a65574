-- Distinct needs rows with a three-letter code, a period start and no negative population.
SELECT upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS location_code, location_name,
  admin1_code, admin2_code, admin_level, regexp_replace(sector_code, '^\s+|\s+$', '', 'g') AS sector_code,
  sector_name, regexp_replace(population_status, '^\s+|\s+$', '', 'g') AS population_status, population,
  reference_period_start, CAST(year(reference_period_start) AS INTEGER) AS year
FROM (SELECT DISTINCT * FROM needs_figures)
WHERE regexp_full_match(upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')), '[A-Z]{3}')
  AND reference_period_start IS NOT NULL AND (population IS NULL OR population >= 0)

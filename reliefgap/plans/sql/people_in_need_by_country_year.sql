-- One people-in-need figure per country-year from the coarsest admin level.
WITH nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y,
         coalesce(lower(sector_name) LIKE '%intersector%', false) AS inter
  FROM (SELECT DISTINCT * FROM needs_figures)),
inn AS (SELECT * FROM nf WHERE population_status = 'INN' AND y BETWEEN 2022 AND 2026),
kept AS (SELECT * FROM inn WHERE inter OR NOT (SELECT coalesce(bool_or(inter), false) FROM inn))
SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year,
  CAST(first(population ORDER BY coalesce(admin_level, 0), population DESC) AS BIGINT) AS people_in_need
FROM kept WHERE population IS NOT NULL GROUP BY 1, 2

-- National people targeted per country-year, preferring cross-sector rows.
WITH nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y,
         coalesce(lower(sector_name) LIKE '%intersector%', false) AS inter
  FROM (SELECT DISTINCT * FROM needs_figures)),
tg AS (SELECT * FROM nf WHERE population_status = 'TGT' AND admin_level = 0 AND y BETWEEN 2022 AND 2026),
kept AS (SELECT * FROM tg WHERE inter OR NOT (SELECT coalesce(bool_or(inter), false) FROM tg))
SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year,
  CAST(coalesce(sum(population), 0) AS BIGINT) AS target_beneficiaries
FROM kept GROUP BY 1, 2

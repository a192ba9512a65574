-- The ten countries with the most funding in the latest funding year up to 2026.
WITH f AS (SELECT DISTINCT * FROM funding_flows WHERE year(reference_period_start) <= 2026),
g AS (SELECT upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3, coalesce(sum(funding_usd), 0) AS total_funding,
    coalesce(sum(requirements_usd), 0) AS total_requirements, avg(funding_pct) AS avg_funding_pct, count(*) AS appeal_count
  FROM f WHERE year(reference_period_start) = (SELECT max(year(reference_period_start)) FROM f) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_funding DESC, iso3) AS INTEGER) AS position, *
FROM g ORDER BY position LIMIT 10

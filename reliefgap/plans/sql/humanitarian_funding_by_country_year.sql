-- Humanitarian-plan requirements and funding per country and year.
WITH ff AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM funding_flows)),
g AS (
  SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year, true AS has_hrp,
    first(appeal_type ORDER BY reference_period_start, appeal_code NULLS LAST, appeal_type NULLS LAST) AS appeal_type,
    first(appeal_code ORDER BY reference_period_start, appeal_code NULLS LAST) FILTER (WHERE appeal_code IS NOT NULL) AS appeal_code,
    coalesce(sum(requirements_usd), 0) AS requirements_usd,
    coalesce(sum(funding_usd), 0) AS funding_usd
  FROM ff
  WHERE y BETWEEN 2022 AND 2026 AND lower(appeal_type) LIKE '%humanitarian%'
  GROUP BY 1, 2)
SELECT iso3, year, has_hrp, appeal_type, appeal_code, requirements_usd, funding_usd,
  CASE WHEN requirements_usd <> 0 THEN funding_usd / requirements_usd END AS funding_coverage_pct,
  requirements_usd - funding_usd AS funding_gap_usd
FROM g

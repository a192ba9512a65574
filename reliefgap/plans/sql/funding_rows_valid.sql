-- Distinct funding rows with a three-letter country code and a period start.
SELECT upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS location_code, location_name,
  regexp_replace(appeal_code, '^\s+|\s+$', '', 'g') AS appeal_code, appeal_name,
  regexp_replace(appeal_type, '^\s+|\s+$', '', 'g') AS appeal_type, requirements_usd, funding_usd, funding_pct,
  reference_period_start, reference_period_end, CAST(year(reference_period_start) AS INTEGER) AS year
FROM (SELECT DISTINCT * FROM funding_flows)
WHERE regexp_full_match(upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')), '[A-Z]{3}')
  AND reference_period_start IS NOT NULL

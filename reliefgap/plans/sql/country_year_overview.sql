-- Need, funding, first appeal and coverage per country for 2024.
WITH nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c, year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM needs_figures)),
need AS (SELECT iso3c AS iso3, CAST(sum(population) AS BIGINT) AS people_in_need FROM nf
         WHERE y = 2024 AND population_status = 'INN' AND sector_code = 'Intersectoral' GROUP BY 1),
ff AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c, year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM funding_flows)),
money AS (
  SELECT iso3c AS iso3, coalesce(sum(funding_usd), 0) AS funding, coalesce(sum(requirements_usd), 0) AS requirements,
    first(appeal_code ORDER BY reference_period_start, appeal_code) FILTER (WHERE appeal_code IS NOT NULL) AS first_appeal
  FROM ff WHERE y = 2024 GROUP BY 1)
SELECT coalesce(n.iso3, m.iso3) AS iso3, n.people_in_need, coalesce(m.funding, 0) AS funding,
  coalesce(m.requirements, 0) AS requirements, m.first_appeal,
  CASE WHEN coalesce(m.requirements, 0) > 0 THEN least(greatest(m.funding / m.requirements, 0), 1) END AS coverage,
  CASE WHEN n.people_in_need > 0 THEN coalesce(m.funding, 0) / n.people_in_need END AS funding_per_capita
FROM need n FULL JOIN money m ON n.iso3 = m.iso3

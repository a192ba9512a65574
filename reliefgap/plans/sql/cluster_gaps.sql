-- Funding gaps divided among clusters by project budget (reads humanitarian_funding and shares).
WITH gaps AS (SELECT iso3, year, funding_gap_usd AS gap FROM humanitarian_funding WHERE funding_gap_usd > 0),
parts AS (
  SELECT g.year, s.cluster, g.iso3, g.gap * s.budget_share AS part FROM gaps g JOIN shares s USING (iso3, year)
  UNION ALL
  SELECT year, 'Unassigned', iso3, gap FROM gaps g WHERE NOT EXISTS (SELECT 1 FROM shares s WHERE s.iso3 = g.iso3 AND s.year = g.year))
SELECT year, cluster, sum(part) AS funding_gap_usd, count(DISTINCT iso3) AS countries,
  sum(part) / sum(sum(part)) OVER (PARTITION BY year) AS share_of_year
FROM parts GROUP BY year, cluster

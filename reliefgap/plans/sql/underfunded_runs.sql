-- Longest run of underfunded years per country (reads humanitarian_funding and crisis_months_kept).
WITH short AS (SELECT *, year - row_number() OVER (PARTITION BY iso3 ORDER BY year) AS run
  FROM humanitarian_funding WHERE funding_coverage_pct IS NULL OR funding_coverage_pct < 0.5),
runs AS (SELECT iso3, count(*) AS len, min(year) AS first, max(year) AS last, sum(funding_gap_usd) AS gap FROM short GROUP BY iso3, run),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY len DESC, first DESC) = 1)
SELECT b.iso3, (SELECT count(*) FROM humanitarian_funding h WHERE h.iso3 = b.iso3) AS plan_years,
  (SELECT count(*) FROM short s WHERE s.iso3 = b.iso3) AS underfunded_years,
  CAST(len AS INTEGER) AS longest_run, first AS run_start, gap AS run_gap_usd,
  (SELECT avg(acaps_severity) FROM crisis_months_kept c WHERE c.iso3 = b.iso3 AND c.year BETWEEN first AND last) AS mean_severity
FROM best b

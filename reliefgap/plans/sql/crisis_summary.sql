-- Monthly crisis summary stated in plain SQL over the raw tables
-- (DuckDB dialect): filtered crisis-months, country-year funding, need
-- and targets, funding state, oversight score, rank cap 8 and centroids.
-- after crisis_steps.sql
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY iso3, year, month
      ORDER BY acaps_severity DESC NULLS LAST, crisis_id ASC NULLS LAST, crisis_name ASC NULLS LAST,
               country_name ASC NULLS LAST) AS INTEGER) AS crisis_rank
  FROM st2 WHERE month IS NOT NULL),
cent AS (
  SELECT iso3, arg_min(centroid_lat, name) AS lat, arg_min(centroid_lng, name) AS lng
  FROM country_geo WHERE centroid_lat IS NOT NULL AND centroid_lng IS NOT NULL GROUP BY iso3)
SELECT r.iso3, r.country_name, coalesce(c.lat, 0.0) AS lat, coalesce(c.lng, 0.0) AS lng, r.year, r.month,
  printf('%04d-%02d', r.year, r.month) AS year_month, r.crisis_id, r.crisis_name, r.acaps_severity,
  r.severity_class, r.has_hrp, r.appeal_type, r.appeal_code, r.funding_state, r.people_in_need,
  r.target_beneficiaries, r.requirements_usd, r.funding_usd, r.funding_gap_usd, r.funding_coverage_pct,
  r.coverage_ratio, r.oversight_score, r.b2b_ratio, r.project_count, r.crisis_rank
FROM ranked r LEFT JOIN cent c ON r.iso3 = c.iso3
WHERE r.crisis_rank <= 8

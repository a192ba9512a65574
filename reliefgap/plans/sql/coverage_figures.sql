-- Dashboard coverage figures (reads country_mismatch).
SELECT CAST(count(*) AS BIGINT) AS countries,
  round(avg(coverage_ratio) * 100, 1) AS avg_coverage_pct,
  CAST(count(*) FILTER (WHERE coverage_ratio < 0.3) AS BIGINT) AS below_30,
  round((sum(total_requirements) - sum(total_funding)) / 1e9, 2) AS total_gap_billions
FROM country_mismatch

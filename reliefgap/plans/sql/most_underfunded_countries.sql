-- The fifteen countries with the largest mismatch score (reads country_mismatch).
SELECT CAST(row_number() OVER (ORDER BY mismatch_score DESC, iso3) AS INTEGER) AS position,
  iso3, country, mismatch_score, severity, coverage_ratio, total_funding, total_requirements
FROM country_mismatch ORDER BY mismatch_score DESC, iso3 LIMIT 15

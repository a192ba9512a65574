-- The ten 2024 snapshot crises with the lowest targeted-to-need coverage (reads crisis_summary).
SELECT CAST(row_number() OVER (ORDER BY coverage_ratio, iso3 NULLS LAST, crisis_id NULLS LAST) AS INTEGER) AS position,
  iso3, crisis_id, crisis_name, coverage_ratio
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s WHERE coverage_ratio IS NOT NULL
ORDER BY coverage_ratio, iso3 NULLS LAST, crisis_id NULLS LAST LIMIT 10

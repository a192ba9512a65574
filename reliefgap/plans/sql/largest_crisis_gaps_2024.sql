-- The six 2024 snapshot crises with the largest funding gap (reads crisis_summary).
SELECT CAST(row_number() OVER (ORDER BY funding_gap_usd DESC, iso3 NULLS LAST, crisis_name NULLS LAST, crisis_id NULLS LAST) AS INTEGER) AS position,
  iso3, country_name, crisis_name AS label, funding_gap_usd,
  CAST(round(coalesce(acaps_severity, 0) / 5 * 100) AS INTEGER) AS trend
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s WHERE funding_gap_usd IS NOT NULL
ORDER BY funding_gap_usd DESC, iso3 NULLS LAST, crisis_name NULLS LAST, crisis_id NULLS LAST LIMIT 6

-- The ten 2024 snapshot crises with the highest oversight score (reads crisis_summary).
SELECT CAST(row_number() OVER (ORDER BY oversight_score DESC, iso3 NULLS LAST, crisis_id NULLS LAST) AS INTEGER) AS position,
  iso3, crisis_id, crisis_name, acaps_severity, oversight_score, funding_state
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s WHERE oversight_score IS NOT NULL
ORDER BY oversight_score DESC, iso3 NULLS LAST, crisis_id NULLS LAST LIMIT 10

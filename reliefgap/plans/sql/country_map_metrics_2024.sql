-- Per-country map colours from the 2024 snapshot (reads crisis_summary).
SELECT iso3, avg(coalesce(acaps_severity, 0)) AS severity, avg(coalesce(oversight_score, 0)) AS oversight_score,
  least(greatest(1 - avg(coalesce(coverage_ratio, 1)), 0), 1) AS funding_gap
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s GROUP BY iso3

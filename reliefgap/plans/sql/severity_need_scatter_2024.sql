-- Severity, need and gap points of the 2024 snapshot (reads crisis_summary).
SELECT iso3, crisis_id, country_name, coalesce(acaps_severity, 0) AS severity,
  CAST(coalesce(people_in_need, 0) AS BIGINT) AS need, coalesce(funding_gap_usd, 0) AS gap
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s WHERE coalesce(acaps_severity, 0) > 0 AND coalesce(people_in_need, 0) > 0

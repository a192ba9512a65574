-- Each crisis's row from its latest month of 2024 (reads crisis_summary).
SELECT iso3, crisis_id, year, month, crisis_name, acaps_severity, funding_state, people_in_need,
  funding_usd, funding_gap_usd, coverage_ratio, oversight_score, crisis_rank
FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id
        ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn
      FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '')
WHERE rn = 1

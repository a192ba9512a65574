-- The ten most severe crisis-months (reads crisis_summary).
SELECT CAST(row_number() OVER (ORDER BY acaps_severity DESC NULLS LAST, year_month DESC, iso3, crisis_rank) AS INTEGER) AS position,
  iso3, country_name, year_month, crisis_id, crisis_name, acaps_severity, funding_state, funding_coverage_pct
FROM crisis_summary ORDER BY position LIMIT 10

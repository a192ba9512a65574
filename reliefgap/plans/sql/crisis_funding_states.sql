-- Filtered crisis-months with country-year facts, funding state and oversight score.
-- after crisis_steps.sql
SELECT crisis_id, iso3, year, month, acaps_severity, has_hrp, appeal_type, appeal_code, requirements_usd,
  funding_usd, funding_gap_usd, funding_coverage_pct, people_in_need, target_beneficiaries, b2b_ratio,
  project_count, funding_state, coverage_ratio, oversight_score
FROM st2

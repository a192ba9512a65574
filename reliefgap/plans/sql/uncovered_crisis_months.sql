-- Crisis-months that no funded plan covers.
-- after coverage_steps.sql
SELECT crisis_id, crisis_year, crisis_month, iso3, false AS has_hrp, true AS overlooked_crisis FROM over

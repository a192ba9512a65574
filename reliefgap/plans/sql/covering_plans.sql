-- Crisis-months paired with every funded plan row covering their country and year.
-- after coverage_steps.sql
SELECT crisis_id, crisis_year, crisis_month, iso3, hrp_code, hrp_year, requirements, funding, true AS has_hrp, false AS overlooked_crisis FROM cov

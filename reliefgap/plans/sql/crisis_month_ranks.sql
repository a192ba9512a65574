-- Crises ranked by severity within each country-month, first eight kept.
-- after crisis_steps.sql
WITH ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY iso3, year, month
      ORDER BY acaps_severity DESC NULLS LAST, crisis_id ASC NULLS LAST, crisis_name ASC NULLS LAST,
               country_name ASC NULLS LAST) AS INTEGER) AS crisis_rank
  FROM st2 WHERE month IS NOT NULL)
SELECT crisis_id, iso3, year, month, printf('%04d-%02d', year, month) AS year_month, acaps_severity,
  funding_state, oversight_score, crisis_rank
FROM ranked WHERE crisis_rank <= 8

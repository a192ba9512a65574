-- The five countries with the largest positive gap in the 2024 funding report
-- (reads funding_report).
SELECT CAST(row_number() OVER (ORDER BY gap DESC, iso3) AS INTEGER) AS position, iso3, country_name, gap,
  '- ' || country_name || ': $' || format('{:,.2f}', gap) || ' shortfall' AS line
FROM funding_report WHERE gap > 0 ORDER BY gap DESC, iso3 LIMIT 5

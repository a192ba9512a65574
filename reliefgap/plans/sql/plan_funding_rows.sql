-- Per-country plan funding without placeholders, out-of-range years or empty codes.
SELECT upper(trim(country_code)) AS country_code, plan_id, trim(code) AS hrp_code, year AS hrp_year,
  name, type_name, requirements, funding, percent_funded
FROM plan_funding
WHERE (name IS NULL OR name <> 'Not specified') AND year BETWEEN 2022 AND 2026
  AND code IS NOT NULL AND trim(code) <> ''

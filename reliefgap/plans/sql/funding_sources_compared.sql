-- Appeals as the funding feed and the plan table know them (reads funding_rows).
WITH feed AS (SELECT location_code AS iso3, year, coalesce(appeal_code, '') AS appeal_code,
    coalesce(sum(requirements_usd), 0) AS asked, coalesce(sum(funding_usd), 0) AS given
  FROM funding_rows WHERE year BETWEEN 2022 AND 2026 GROUP BY ALL),
plans AS (SELECT upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS iso3, year, coalesce(regexp_replace(code, '^\s+|\s+$', '', 'g'), '') AS appeal_code,
    coalesce(sum(requirements), 0) AS asked, coalesce(sum(funding), 0) AS given
  FROM plan_funding WHERE year BETWEEN 2022 AND 2026 AND name IS DISTINCT FROM 'Not specified' GROUP BY ALL)
SELECT iso3, year, appeal_code, CASE WHEN p.asked IS NULL THEN 'feed' WHEN f.asked IS NULL THEN 'plans' ELSE 'both' END AS found_in,
  f.asked AS feed_requirements_usd, p.asked AS plan_requirements_usd, f.asked - p.asked AS requirements_diff_usd,
  f.given AS feed_funding_usd, p.given AS plan_funding_usd, f.given - p.given AS funding_diff_usd
FROM feed f FULL JOIN plans p USING (iso3, year, appeal_code)

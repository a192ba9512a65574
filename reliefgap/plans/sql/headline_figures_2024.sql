-- Headline figures of the 2024 snapshot, country-year amounts counted once (reads crisis_summary).
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1),
cy AS (SELECT iso3, year, max(coalesce(people_in_need, 0)) AS pin, max(coalesce(funding_gap_usd, 0)) AS gap
       FROM s GROUP BY iso3, year)
SELECT (SELECT CAST(count(DISTINCT iso3) AS BIGINT) FROM s) AS total_countries,
  (SELECT CAST(count(*) AS BIGINT) FROM s) AS active_crises,
  (SELECT CAST(coalesce(sum(pin), 0) AS BIGINT) FROM cy) AS total_people_in_need,
  (SELECT CAST(coalesce(sum(gap), 0) AS DOUBLE) FROM cy) AS total_gap,
  (SELECT coalesce(avg(coalesce(oversight_score, 0)), 0) FROM s) AS avg_oversight

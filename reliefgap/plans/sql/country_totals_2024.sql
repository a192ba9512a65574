-- Crisis count and country-level maxima from the 2024 snapshot (reads crisis_summary).
SELECT iso3, CAST(count(*) AS BIGINT) AS crisis_count,
  greatest(max(coalesce(funding_usd, 0)), 0) AS total_funding,
  CAST(greatest(max(coalesce(people_in_need, 0)), 0) AS BIGINT) AS total_people_in_need
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s GROUP BY iso3

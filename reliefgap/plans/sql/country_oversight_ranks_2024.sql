-- Countries by mean oversight score in the 2024 snapshot (reads crisis_summary).
WITH c AS (SELECT iso3, avg(coalesce(oversight_score, 0)) AS avg_oversight FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iso3, crisis_id ORDER BY month DESC, crisis_rank ASC, crisis_name DESC) AS rn FROM crisis_summary WHERE year = 2024 AND crisis_id IS NOT NULL AND crisis_id <> '') WHERE rn = 1) s GROUP BY iso3)
SELECT iso3, avg_oversight,
  CAST(row_number() OVER (ORDER BY avg_oversight DESC, iso3 NULLS LAST) AS INTEGER) AS rank,
  CAST(count(*) OVER () AS INTEGER) AS total
FROM c

-- Per-country funding, gap, requested and percent covered for 2024 (reads crisis_summary).
WITH one AS (
  SELECT iso3, arg_min(country_name, (country_name, month, crisis_rank)) AS country_name,
    arg_min(funding_usd, (country_name, month, crisis_rank)) AS f,
    arg_min(funding_gap_usd, (country_name, month, crisis_rank)) AS g,
    arg_min(requirements_usd, (country_name, month, crisis_rank)) AS r
  FROM crisis_summary
  WHERE year = 2024 AND iso3 IS NOT NULL AND country_name IS NOT NULL AND country_name <> ''
  GROUP BY iso3),
k AS (SELECT iso3, country_name, coalesce(f, 0) AS funding,
        CASE WHEN g IS NULL OR g = 0 THEN coalesce(r, 0) - coalesce(f, 0) ELSE g END AS gap FROM one)
SELECT iso3, country_name, funding, gap, funding + gap AS requested,
  CASE WHEN funding + gap > 0 THEN funding / (funding + gap) * 100 ELSE 0 END AS percent_covered
FROM k

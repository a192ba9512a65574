-- Mean and median project B2B per country-year against the project-level 25th percentile.
-- after project_steps.sql
WITH ids AS (SELECT * FROM (SELECT * EXCLUDE (project_id), project_code || '_' || CAST(year AS VARCHAR) AS project_id,
    row_number() OVER (PARTITION BY project_code || '_' || CAST(year AS VARCHAR) ORDER BY plan_id, fetched_at, requested_funds) AS rn
  FROM eff) WHERE rn = 1 AND b2b_ratio IS NOT NULL),
p AS (SELECT quantile_cont(b2b_ratio, 0.25) AS p25 FROM ids)
SELECT iso3, year, avg(b2b_ratio) AS mean_b2b, median(b2b_ratio) AS median_b2b, CAST(count(*) AS BIGINT) AS project_count,
  (SELECT p25 FROM p) AS p25, avg(b2b_ratio) < (SELECT p25 FROM p) AS below_p25
FROM ids GROUP BY iso3, year

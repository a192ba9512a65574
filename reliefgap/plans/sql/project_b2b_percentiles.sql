-- Average-rank percentile of B2B within its cluster, cluster median, extreme tenths.
-- after project_steps.sql
WITH r AS (SELECT *, (rank() OVER w + count(*) OVER (PARTITION BY cluster, b2b_ratio) - 1 + rank() OVER w) / 2.0 / count(*) OVER (PARTITION BY cluster) AS b2b_percentile, median(b2b_ratio) OVER (PARTITION BY cluster) AS cluster_median_b2b FROM eff WINDOW w AS (PARTITION BY cluster ORDER BY b2b_ratio))
SELECT project_code, plan_id, year, cluster, b2b_ratio, cluster_median_b2b, b2b_percentile, b2b_percentile < 0.10 OR b2b_percentile > 0.90 AS pct_outlier FROM r

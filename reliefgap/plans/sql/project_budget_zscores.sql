-- Budget standardised within its cluster (sample deviation; 0 if undefined).
-- after project_steps.sql
SELECT project_code, plan_id, year, cluster, requested_funds, CASE WHEN stddev_samp(requested_funds) OVER (PARTITION BY cluster) > 0 THEN (requested_funds - avg(requested_funds) OVER (PARTITION BY cluster)) / stddev_samp(requested_funds) OVER (PARTITION BY cluster) ELSE 0 END AS budget_zscore FROM eff

-- The thirty fence outliers with the largest absolute cluster z-score
-- (reads project_benchmarked).
SELECT CAST(row_number() OVER (ORDER BY abs(cluster_budget_zscore) DESC, project_code, plan_id, plan_year) AS INTEGER) AS position,
  project_code, plan_id, plan_year, cluster, budget, cluster_budget_zscore
FROM project_benchmarked WHERE cluster_outlier AND cluster_budget_zscore IS NOT NULL
ORDER BY abs(cluster_budget_zscore) DESC, project_code, plan_id, plan_year LIMIT 30

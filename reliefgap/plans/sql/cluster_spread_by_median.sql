-- Cluster budget statistics ordered by median (reads cluster_benchmarks).
SELECT CAST(row_number() OVER (ORDER BY median DESC NULLS LAST, cluster) AS INTEGER) AS position,
  cluster, project_count, avg_budget, median, p25, p75, iqr
FROM cluster_benchmarks

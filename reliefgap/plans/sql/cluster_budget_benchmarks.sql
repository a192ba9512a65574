-- Per-cluster budget statistics, discrete quartiles and outlier fences.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_full_match(regexp_replace(current_requested_funds, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(current_requested_funds, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS budget
  FROM (SELECT DISTINCT * FROM aid_projects)),
l AS (
  SELECT code AS project_code, plan_id, year AS plan_year, budget,
    coalesce(global_clusters[1].name, 'Unknown') AS cluster
  FROM (SELECT *, row_number() OVER (PARTITION BY code, plan_id, year ORDER BY fetched_at DESC, budget DESC) AS rn FROM p)
  WHERE rn = 1 AND budget > 0),
b AS (
  SELECT cluster, CAST(count(*) AS BIGINT) AS project_count, avg(budget) AS avg_budget, stddev_samp(budget) AS std_budget,
    min(budget) AS min_budget, max(budget) AS max_budget,
    quantile_disc(budget, 0.25) AS p25, quantile_disc(budget, 0.5) AS median, quantile_disc(budget, 0.75) AS p75,
    sum(budget) AS total_budget
  FROM l GROUP BY cluster),
bench AS (
  SELECT *, p75 - p25 AS iqr, p25 - 1.5 * (p75 - p25) AS lower_bound, p75 + 1.5 * (p75 - p25) AS upper_bound FROM b)
SELECT cluster, project_count, avg_budget, std_budget, min_budget, max_budget, p25, median, p75, total_budget, iqr, lower_bound, upper_bound FROM bench

-- The ten project-years with the highest cost per beneficiary.
-- after project_steps.sql
WITH ids AS (SELECT * FROM (SELECT * EXCLUDE (project_id), project_code || '_' || CAST(year AS VARCHAR) AS project_id,
    row_number() OVER (PARTITION BY project_code || '_' || CAST(year AS VARCHAR) ORDER BY plan_id, fetched_at, requested_funds) AS rn
  FROM eff) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY cost_per_beneficiary DESC, project_id) AS INTEGER) AS position,
  project_id, project_name, iso3, cluster, cost_per_beneficiary
FROM ids WHERE cost_per_beneficiary IS NOT NULL ORDER BY cost_per_beneficiary DESC, project_id LIMIT 10

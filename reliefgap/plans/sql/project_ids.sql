-- One row per project-year id: smallest plan, then earliest fetch, then smallest budget.
-- after project_steps.sql
SELECT project_id, project_code, plan_id, year, iso3, cluster, requested_funds, target_beneficiaries, b2b_ratio FROM (SELECT * EXCLUDE (project_id), project_code || '_' || CAST(year AS VARCHAR) AS project_id, row_number() OVER (PARTITION BY project_code || '_' || CAST(year AS VARCHAR) ORDER BY plan_id, fetched_at, requested_funds) AS rn FROM eff) WHERE rn = 1

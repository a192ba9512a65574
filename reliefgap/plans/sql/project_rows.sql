-- Typed project rows: country, first cluster and sector, numeric funds, cut texts.
-- after project_steps.sql
SELECT project_id, project_code, plan_id, year, iso3, cluster, sector, requested_funds, orig_requested_funds, project_name, description, objectives, fetched_at FROM flat

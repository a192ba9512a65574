-- Targeted people allocated to projects by budget share.
-- after project_steps.sql
SELECT project_code, plan_id, iso3, year, cluster, requested_funds, sector_tgt, country_tgt, target_beneficiaries, allocated_by FROM alloc

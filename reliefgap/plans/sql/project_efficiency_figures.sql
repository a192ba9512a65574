-- Beneficiaries per dollar, cost per beneficiary and revision ratio.
-- after project_steps.sql
SELECT project_code, plan_id, iso3, year, cluster, requested_funds, target_beneficiaries, b2b_ratio, cost_per_beneficiary, budget_revision_ratio FROM eff

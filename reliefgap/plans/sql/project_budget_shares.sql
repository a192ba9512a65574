-- Each project's share of its country-year-cluster and country-year budgets.
-- after project_steps.sql
SELECT project_code, plan_id, iso3, year, cluster, requested_funds, cluster_year_budget, country_year_budget, cluster_budget_share, budget_share FROM shares

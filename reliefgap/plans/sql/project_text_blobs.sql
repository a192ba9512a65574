-- Searchable text per project: ten ' | '-separated parts, cut to 2,000 characters.
-- after project_steps.sql
SELECT project_code, plan_id, year, substr(coalesce(project_name, '') || ' | ' || coalesce(cluster, '') || ' | ' || coalesce(sector, '') || ' | ' || coalesce(description, '') || ' | ' || coalesce(country_name, '') || ' | ' || coalesce(CAST(year AS VARCHAR), '') || ' | Budget: $' || format('{:,.0f}', requested_funds) || ' | Beneficiaries: ' || format('{:,.0f}', CAST(target_beneficiaries AS DOUBLE)) || ' | B2B ratio: ' || format('{:.4f}', b2b_ratio) || ' | Cost per person: $' || format('{:.2f}', cost_per_beneficiary), 1, 2000) AS text_blob FROM eff

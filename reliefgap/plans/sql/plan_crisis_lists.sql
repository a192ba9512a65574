-- Crises under each plan-year with funding per covered crisis, and overlooked crises per year.
-- after coverage_steps.sql
WITH cp AS (SELECT DISTINCT hrp_code, hrp_year, crisis_id FROM cov WHERE crisis_id IS NOT NULL), cnt AS (SELECT hrp_code, hrp_year, CAST(count(*) AS BIGINT) AS covered_crisis_count FROM cp GROUP BY 1, 2), money AS (SELECT hrp_code, hrp_year, sum(funding) AS f FROM pf WHERE hrp_funds_available GROUP BY 1, 2)
SELECT 'covered' AS status, cp.hrp_code, cp.hrp_year, cp.crisis_id, cp.hrp_year AS crisis_year, cnt.covered_crisis_count, money.f / cnt.covered_crisis_count AS funding_per_crisis FROM cp JOIN cnt USING (hrp_code, hrp_year) LEFT JOIN money USING (hrp_code, hrp_year) UNION ALL SELECT DISTINCT 'overlooked', CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), crisis_id, crisis_year, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE) FROM over WHERE crisis_id IS NOT NULL

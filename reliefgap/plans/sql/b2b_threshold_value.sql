-- The 25th percentile (interpolated) of country-year B2B; 0 with no rows
-- (reads humanitarian_funding and national_targets).
SELECT coalesce(quantile_cont(t.target_beneficiaries / h.funding_usd, 0.25), 0) AS b2b_threshold
FROM humanitarian_funding h JOIN national_targets t USING (iso3, year)
WHERE h.funding_usd > 0 AND t.target_beneficiaries > 0

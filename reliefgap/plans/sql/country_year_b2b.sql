-- Beneficiaries targeted per funding dollar per country-year with both positive
-- (reads humanitarian_funding and national_targets).
SELECT h.iso3, h.year, t.target_beneficiaries, h.funding_usd,
  t.target_beneficiaries / h.funding_usd AS b2b_ratio, CAST(1 AS INTEGER) AS project_count
FROM humanitarian_funding h JOIN national_targets t USING (iso3, year)
WHERE h.funding_usd > 0 AND t.target_beneficiaries > 0

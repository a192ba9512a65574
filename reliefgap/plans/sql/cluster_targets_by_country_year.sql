-- National people targeted per country, year and cluster (13 clusters and aliases).
WITH nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM needs_figures)),
m(sector_name, cluster) AS (VALUES
  ('Health', 'Health'), ('Protection', 'Protection'), ('Nutrition', 'Nutrition'),
  ('Education', 'Education'), ('Early Recovery', 'Early Recovery'), ('Logistics', 'Logistics'),
  ('Emergency Telecommunications', 'Emergency Telecommunications'), ('Multi-Sector', 'Multi-Sector'),
  ('Food Security', 'Food Security'), ('Water Sanitation Hygiene', 'Water Sanitation Hygiene'),
  ('Emergency Shelter and NFI', 'Emergency Shelter and NFI'),
  ('Camp Coordination and Camp Management', 'Camp Coordination and Camp Management'),
  ('Coordination and Common Services', 'Coordination and Common Services'),
  ('Food Security & Livelihoods', 'Food Security'), ('WASH', 'Water Sanitation Hygiene'),
  ('Water, Sanitation and Hygiene', 'Water Sanitation Hygiene'), ('Shelter/NFI', 'Emergency Shelter and NFI'),
  ('Shelter and Non-Food Items', 'Emergency Shelter and NFI'),
  ('Camp Coordination / Management', 'Camp Coordination and Camp Management'),
  ('Coordination', 'Coordination and Common Services'))
SELECT nf.iso3c AS iso3, CAST(nf.y AS INTEGER) AS year, m.cluster,
  CAST(coalesce(sum(nf.population), 0) AS BIGINT) AS sector_target
FROM nf JOIN m ON nf.sector_name = m.sector_name
WHERE nf.population_status = 'TGT' AND nf.admin_level = 0 AND nf.y BETWEEN 2022 AND 2026
  AND coalesce(nf.sector_code <> 'Intersectoral', true)
GROUP BY 1, 2, 3

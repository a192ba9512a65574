-- Project rows, budget shares, targeted people and their efficiency, as steps of other statements.
WITH pl AS (
  SELECT plan_id, request_year AS year,
    CASE WHEN len(locations) > 0 AND locations[1].iso3 IS NOT NULL AND locations[1].iso3 <> ''
         THEN upper(locations[1].iso3) END AS plan_iso3,
    CASE WHEN len(locations) > 0 AND locations[1].iso3 IS NOT NULL AND locations[1].iso3 <> ''
         THEN locations[1].name
         WHEN plan_version.name IS NULL THEN NULL
         WHEN regexp_matches(plan_version.name, '[0-9]{4}')
         THEN regexp_replace(regexp_extract(plan_version.name, '^(.*?)[0-9]{4}', 1), '[ :-]+$', '')
         ELSE '' END AS country_name
  FROM (SELECT DISTINCT * FROM response_plans)),
flat AS (
  SELECT p.project_id, p.code AS project_code, p.plan_id, p.year,
    CASE WHEN regexp_full_match(upper(substr(p.code, 2, 3)), '[A-Z]{3}') THEN upper(substr(p.code, 2, 3))
         ELSE pl.plan_iso3 END AS iso3,
    coalesce(p.global_clusters[1].name, 'Unknown') AS cluster, coalesce(p.sectors[1].name, '') AS sector,
    CASE WHEN regexp_full_match(regexp_replace(p.current_requested_funds, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(p.current_requested_funds, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS requested_funds,
    CASE WHEN regexp_full_match(regexp_replace(p.orig_requested_funds, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(p.orig_requested_funds, '^\s+|\s+$', '', 'g') AS DOUBLE) ELSE 0 END AS orig_requested_funds,
    substr(p.name, 1, 300) AS project_name, substr(p.description, 1, 500) AS description,
    substr(p.objectives, 1, 500) AS objectives, p.fetched_at, pl.country_name
  FROM (SELECT DISTINCT * FROM aid_projects) p LEFT JOIN pl ON p.plan_id = pl.plan_id AND p.year = pl.year),
shares AS (
  SELECT *, requested_funds / sum(requested_funds) OVER (PARTITION BY iso3, year, cluster) AS cluster_budget_share,
    requested_funds / sum(requested_funds) OVER (PARTITION BY iso3, year) AS budget_share,
    sum(requested_funds) OVER (PARTITION BY iso3, year, cluster) AS cluster_year_budget,
    sum(requested_funds) OVER (PARTITION BY iso3, year) AS country_year_budget
  FROM flat WHERE requested_funds > 0 AND iso3 IS NOT NULL),
nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c, year(reference_period_start) AS y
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
  ('Coordination', 'Coordination and Common Services')),
st AS (
  SELECT nf.iso3c AS iso3, CAST(nf.y AS INTEGER) AS year, m.cluster, CAST(coalesce(sum(nf.population), 0) AS BIGINT) AS sector_tgt
  FROM nf JOIN m ON nf.sector_name = m.sector_name
  WHERE nf.population_status = 'TGT' AND nf.admin_level = 0 AND nf.y BETWEEN 2022 AND 2026
    AND coalesce(nf.sector_code <> 'Intersectoral', true)
  GROUP BY 1, 2, 3),
ct AS (
  SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year, CAST(sum(population) AS BIGINT) AS country_tgt FROM nf
  WHERE population_status = 'TGT' AND admin_level = 0 AND y BETWEEN 2022 AND 2026
    AND coalesce(lower(sector_name) LIKE '%intersector%', false)
  GROUP BY 1, 2),
alloc AS (
  SELECT s.*, st.sector_tgt, ct.country_tgt,
    CAST(CASE WHEN st.sector_tgt > 0 THEN round_even(st.sector_tgt * s.cluster_budget_share, 0)
              ELSE round_even(coalesce(ct.country_tgt, 0) * s.budget_share, 0) END AS BIGINT) AS target_beneficiaries,
    CASE WHEN st.sector_tgt > 0 THEN 'sector' WHEN coalesce(ct.country_tgt, 0) > 0 THEN 'country' ELSE 'none' END AS allocated_by
  FROM shares s LEFT JOIN st USING (iso3, year, cluster) LEFT JOIN ct USING (iso3, year)),
eff AS (
  SELECT *, target_beneficiaries / requested_funds AS b2b_ratio, requested_funds / target_beneficiaries AS cost_per_beneficiary,
    CASE WHEN orig_requested_funds > 0 THEN requested_funds / orig_requested_funds ELSE 1.0 END AS budget_revision_ratio
  FROM alloc WHERE target_beneficiaries > 0)

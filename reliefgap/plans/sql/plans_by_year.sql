-- One row per plan and requested year with its resolved country.
SELECT plan_id, request_year AS year,
  CASE WHEN len(locations) > 0 AND locations[1].iso3 IS NOT NULL AND locations[1].iso3 <> ''
       THEN upper(locations[1].iso3) END AS iso3,
  CASE WHEN len(locations) > 0 AND locations[1].iso3 IS NOT NULL AND locations[1].iso3 <> ''
       THEN locations[1].name
       WHEN plan_version.name IS NULL THEN NULL
       WHEN regexp_matches(plan_version.name, '[0-9]{4}')
       THEN regexp_replace(regexp_extract(plan_version.name, '^(.*?)[0-9]{4}', 1), '[ :-]+$', '')
       ELSE '' END AS country_name,
  plan_version.name AS name, plan_version.id AS version_id,
  revised_requirements AS requirements, total_funding AS funding, categories
FROM (SELECT DISTINCT * FROM response_plans)

-- Crisis-months and funded plans by year, as steps of other statements.
WITH n AS (
  SELECT *,
    regexp_replace(iso3, '^\s+|\s+$', '', 'g') AS iso3_t,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country_t,
    coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
    coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS m
  FROM (SELECT DISTINCT * FROM severity_feed)),
cm AS (
  SELECT crisis_id, CAST(y AS INTEGER) AS crisis_year, CAST(m AS INTEGER) AS crisis_month,
    upper(regexp_replace(CASE WHEN iso3_t LIKE '[%' AND json_valid(iso3_t)
         THEN json_extract_string(iso3_t, '$[0]') ELSE iso3_t END, '^\s+|\s+$', '', 'g')) AS iso3,
    CASE WHEN country_t LIKE '[%' AND json_valid(country_t)
         THEN json_extract_string(country_t, '$[0]') ELSE country_t END AS country,
    crisis_name, inform_severity_index, people_in_need
  FROM n WHERE y BETWEEN 2022 AND 2026),
one AS (
  SELECT plan_id, arg_min(code, request_year) AS code, arg_min(years, request_year) AS years,
         arg_min(location_codes, request_year) AS location_codes
  FROM response_plans GROUP BY plan_id),
ys AS (
  SELECT DISTINCT plan_id, CAST(trim(y) AS INTEGER) AS year
  FROM one, unnest(string_split(years, '|')) AS t(y)
  WHERE regexp_full_match(trim(y), '[0-9]+') AND CAST(trim(y) AS INTEGER) BETWEEN 2022 AND 2026),
py AS (
  SELECT one.plan_id, trim(one.code) AS code, ys.year,
    CASE WHEN one.location_codes IS NULL THEN []::VARCHAR[]
         ELSE list_filter(list_transform(string_split(one.location_codes, '|'), lambda x: trim(x)), lambda x: x <> '') END AS locations
  FROM one JOIN ys USING (plan_id)),
pfc AS (
  SELECT upper(trim(country_code)) AS country_code, trim(code) AS hrp_code, year AS hrp_year,
    name, type_name, requirements, funding, percent_funded
  FROM plan_funding
  WHERE (name IS NULL OR name <> 'Not specified') AND year BETWEEN 2022 AND 2026
    AND code IS NOT NULL AND trim(code) <> ''),
pf AS (
  SELECT py.plan_id, pfc.hrp_code, pfc.hrp_year, pfc.country_code, pfc.name AS hrp_name, pfc.type_name AS hrp_type_name,
    py.locations, pfc.requirements, pfc.funding, coalesce(pfc.requirements > 0, false) AS hrp_funds_available
  FROM py JOIN pfc ON py.code = pfc.hrp_code AND py.year = pfc.hrp_year),
cov AS (
  SELECT cm.*, pf.hrp_code, pf.hrp_year, pf.hrp_name, pf.requirements, pf.funding, pf.country_code, pf.plan_id
  FROM cm JOIN pf ON cm.iso3 = pf.country_code AND cm.crisis_year = pf.hrp_year
  WHERE pf.hrp_funds_available AND list_contains(pf.locations, cm.iso3)),
over AS (
  SELECT cm.* FROM cm
  WHERE NOT EXISTS (
    SELECT 1 FROM cov c
    WHERE (cm.crisis_id IS NOT NULL AND c.crisis_id = cm.crisis_id
           AND c.crisis_year IS NOT DISTINCT FROM cm.crisis_year AND c.crisis_month IS NOT DISTINCT FROM cm.crisis_month)
       OR (cm.crisis_id IS NULL AND c.crisis_id IS NULL AND c.crisis_year IS NOT DISTINCT FROM cm.crisis_year
           AND c.crisis_month IS NOT DISTINCT FROM cm.crisis_month AND c.iso3 IS NOT DISTINCT FROM cm.iso3
           AND c.country IS NOT DISTINCT FROM cm.country AND c.crisis_name IS NOT DISTINCT FROM cm.crisis_name
           AND c.inform_severity_index IS NOT DISTINCT FROM cm.inform_severity_index
           AND c.people_in_need IS NOT DISTINCT FROM cm.people_in_need)))

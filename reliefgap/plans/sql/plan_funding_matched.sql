-- Plan-years matched to their funding rows.
WITH one AS (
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
pf AS (
  SELECT upper(trim(country_code)) AS country_code, trim(code) AS hrp_code, year AS hrp_year,
    name, type_name, requirements, funding, percent_funded
  FROM plan_funding
  WHERE (name IS NULL OR name <> 'Not specified') AND year BETWEEN 2022 AND 2026
    AND code IS NOT NULL AND trim(code) <> '')
SELECT py.plan_id, pf.hrp_code, pf.hrp_year, pf.country_code, pf.name AS hrp_name, pf.type_name AS hrp_type_name,
  py.locations, array_to_string(py.locations, ' | ') AS hrp_locations, pf.requirements, pf.funding,
  pf.percent_funded AS percent_funding, coalesce(pf.requirements > 0, false) AS hrp_funds_available
FROM py JOIN pf ON py.code = pf.hrp_code AND py.year = pf.hrp_year

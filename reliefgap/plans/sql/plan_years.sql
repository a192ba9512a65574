-- One row per plan and covered year 2022-2026 with its location codes.
WITH one AS (
  SELECT plan_id, arg_min(code, request_year) AS code, arg_min(plan_name, request_year) AS plan_name,
         arg_min(years, request_year) AS years, arg_min(location_codes, request_year) AS location_codes
  FROM response_plans GROUP BY plan_id),
ys AS (
  SELECT DISTINCT plan_id, CAST(trim(y) AS INTEGER) AS year
  FROM one, unnest(string_split(years, '|')) AS t(y)
  WHERE regexp_full_match(trim(y), '[0-9]+') AND CAST(trim(y) AS INTEGER) BETWEEN 2022 AND 2026)
SELECT one.plan_id, trim(one.code) AS code, one.plan_name, ys.year,
  CASE WHEN one.location_codes IS NULL THEN []::VARCHAR[]
       ELSE list_filter(list_transform(string_split(one.location_codes, '|'), lambda x: trim(x)), lambda x: x <> '') END AS locations
FROM one JOIN ys USING (plan_id)

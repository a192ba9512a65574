-- Distinct driver categories, rows listing each, and the share of rows with any.
WITH f AS (
  SELECT *, regexp_replace(drivers, '^\s+|\s+$', '', 'g') AS d FROM (SELECT DISTINCT * FROM severity_feed)),
p AS (SELECT *, CASE WHEN d LIKE '[%' AND json_valid(d) AND json_type(d) = 'ARRAY'
                     THEN CAST(json_transform(d, '["VARCHAR"]') AS VARCHAR[]) END AS arr FROM f),
share AS (SELECT count(*) FILTER (WHERE len(arr) > 0) / count(*) AS s FROM p)
SELECT c AS category, CAST(count(*) AS BIGINT) AS row_count, (SELECT s FROM share) AS share_with_drivers
FROM (SELECT DISTINCT rowid_ AS r, unnest(arr) AS c FROM (SELECT row_number() OVER () AS rowid_, arr FROM p WHERE len(arr) > 0))
WHERE c IS NOT NULL GROUP BY c

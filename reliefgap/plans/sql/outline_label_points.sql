-- Plain mean of outer-ring vertices per Polygon or MultiPolygon outline.
WITH s AS (
  SELECT iso3, name, json_extract_string(shape_geojson, '$.type') AS kind,
         json_extract(shape_geojson, '$.coordinates') AS coords
  FROM country_geo WHERE json_valid(shape_geojson)),
v AS (
  SELECT iso3, name,
    CASE WHEN kind = 'Polygon' THEN CAST(coords AS DOUBLE[][][])[1]
         WHEN kind = 'MultiPolygon' THEN flatten(list_transform(CAST(coords AS DOUBLE[][][][]), lambda p: p[1])) END AS pts
  FROM s)
SELECT iso3, name, list_avg(list_transform(pts, lambda p: p[2])) AS lat, list_avg(list_transform(pts, lambda p: p[1])) AS lng
FROM v WHERE pts IS NOT NULL AND len(pts) > 0

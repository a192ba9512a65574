-- Map position of every country with filtered crises; (0, 0) when unknown.
WITH c AS (SELECT DISTINCT iso3 FROM crisis_filtered WHERE iso3 IS NOT NULL),
cent AS (
  SELECT iso3, arg_min(centroid_lat, (name, centroid_lat, centroid_lng)) AS lat,
         arg_min(centroid_lng, (name, centroid_lat, centroid_lng)) AS lng
  FROM country_geo WHERE centroid_lat IS NOT NULL AND centroid_lng IS NOT NULL GROUP BY iso3)
SELECT c.iso3, coalesce(cent.lat, 0.0) AS lat, coalesce(cent.lng, 0.0) AS lng, cent.lat IS NOT NULL AS known
FROM c LEFT JOIN cent USING (iso3)

-- Population with the latest year copied into wholly absent 2025 and 2026.
WITH p AS (SELECT DISTINCT year, upper(trim(iso3)) AS iso3, population FROM population_counts),
latest AS (SELECT max(year) AS y FROM p),
targets(y) AS (VALUES (2025), (2026))
SELECT year, iso3, population FROM p
UNION ALL
SELECT CAST(t.y AS INTEGER) AS year, p.iso3, p.population
FROM targets t JOIN p ON p.year = (SELECT y FROM latest)
WHERE NOT EXISTS (SELECT 1 FROM p p2 WHERE p2.year = t.y)

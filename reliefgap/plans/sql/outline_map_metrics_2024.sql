-- Every outline with the 2024 map metrics, defaults where a country has none
-- (reads country_map_metrics).
SELECT g.iso3, g.name, m.iso3 IS NOT NULL AS has_crisis, coalesce(m.severity, 1.0) AS severity,
  coalesce(m.funding_gap, 0.0) AS funding_gap, coalesce(m.oversight_score, 0.0) AS oversight_score,
  least(greatest((coalesce(m.severity, 1.0) - 1) / 4, 0), 1) AS severity_scaled,
  coalesce(m.oversight_score, 0.0) / 5 AS oversight_scaled
FROM country_geo g LEFT JOIN country_map_metrics m ON g.iso3 = m.iso3

-- Derived severity class per distinct feed row and agreement with the category.
WITH d AS (
  SELECT *, CASE WHEN inform_severity_index IS NULL THEN 'Unknown'
                 WHEN inform_severity_index < 1 THEN 'Very Low'
                 WHEN inform_severity_index < 2 THEN 'Low'
                 WHEN inform_severity_index < 3 THEN 'Medium'
                 WHEN inform_severity_index < 4 THEN 'High'
                 ELSE 'Very High' END AS derived_class
  FROM (SELECT DISTINCT * FROM severity_feed))
SELECT crisis_id, year, month, inform_severity_index AS acaps_severity, derived_class,
  CASE WHEN inform_severity_category IS NOT NULL
       THEN lower(regexp_replace(inform_severity_category, '^\s+|\s+$', '', 'g')) = lower(derived_class) END AS agrees
FROM d

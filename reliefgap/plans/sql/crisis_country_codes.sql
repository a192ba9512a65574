-- Distinct three-letter codes named by crisis ids.
WITH c AS (
  SELECT regexp_replace(crisis_id, '^\s+|\s+$', '', 'g') AS cid FROM severity_feed WHERE crisis_id IS NOT NULL),
k AS (SELECT upper(CASE WHEN strpos(cid, '-') > 0 THEN split_part(cid, '-', 1) ELSE substr(cid, 1, 3) END) AS iso3 FROM c)
SELECT DISTINCT iso3 FROM k WHERE regexp_full_match(iso3, '[A-Z]{3}')

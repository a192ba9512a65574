-- One row per month and crisis: latest fetch per kind, larger value on equal fetch time.
WITH r AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(year_month), '[0-9]{4}-[0-9]{2}')
         THEN strftime(try_strptime(trim(year_month), '%Y-%m'), '%Y-%m')
         ELSE strftime(try_strptime(trim(year_month), '%b%Y'), '%Y-%m') END AS ym,
    regexp_replace(coalesce(crisis_id, crisis_code, record_key), '^\s+|\s+$', '', 'g') AS cid
  FROM crisis_impact),
k AS (SELECT * FROM r WHERE ym IS NOT NULL AND cid IS NOT NULL AND cid <> '')
SELECT ym AS year_month, cid AS crisis_id,
  arg_max_null(percent_affected_pop, (fetched_at, coalesce(percent_affected_pop, -1e300))) FILTER (WHERE kind = 'impact') AS percent_affected_pop,
  arg_max_null(people_in_minimal, (fetched_at, coalesce(people_in_minimal, -1e300))) FILTER (WHERE kind = 'conditions') AS people_in_minimal,
  arg_max_null(people_in_stressed, (fetched_at, coalesce(people_in_stressed, -1e300))) FILTER (WHERE kind = 'conditions') AS people_in_stressed,
  arg_max_null(people_in_moderate, (fetched_at, coalesce(people_in_moderate, -1e300))) FILTER (WHERE kind = 'conditions') AS people_in_moderate,
  arg_max_null(people_in_severe, (fetched_at, coalesce(people_in_severe, -1e300))) FILTER (WHERE kind = 'conditions') AS people_in_severe,
  arg_max_null(people_in_extreme, (fetched_at, coalesce(people_in_extreme, -1e300))) FILTER (WHERE kind = 'conditions') AS people_in_extreme
FROM k GROUP BY 1, 2

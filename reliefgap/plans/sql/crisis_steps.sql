-- Crisis-months with their country-year facts, as steps of other statements.
WITH feed AS (SELECT DISTINCT * FROM severity_feed),
n AS (
  SELECT *,
    regexp_replace(iso3, '^\s+|\s+$', '', 'g') AS iso3_t,
    regexp_replace(country, '^\s+|\s+$', '', 'g') AS country_t,
    coalesce(year, year(try_strptime(filter_date, '%Y-%m-%d'))) AS y,
    coalesce(month, month(try_strptime(filter_date, '%Y-%m-%d'))) AS m
  FROM feed),
crises AS (
  SELECT crisis_id,
    upper(regexp_replace(CASE WHEN iso3_t LIKE '[%' AND json_valid(iso3_t)
         THEN json_extract_string(iso3_t, '$[0]') ELSE iso3_t END, '^\s+|\s+$', '', 'g')) AS iso3,
    CASE WHEN country_t LIKE '[%' AND json_valid(country_t)
         THEN json_extract_string(country_t, '$[0]') ELSE country_t END AS country_name,
    crisis_name, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
    inform_severity_index AS acaps_severity, inform_severity_category AS severity_class
  FROM n
  WHERE y BETWEEN 2022 AND 2026
    AND lower(regexp_replace(regional_or_country, '^\s+|\s+$', '', 'g')) = 'country'
    AND regexp_replace(individual_aggregated, '^\s+|\s+$', '', 'g') = 'Individual'
    AND inform_severity_index IS NOT NULL),
ff AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM funding_flows)),
hrp AS (
  SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year, true AS has_hrp,
    first(appeal_type ORDER BY reference_period_start, appeal_code NULLS LAST, appeal_type NULLS LAST) AS appeal_type,
    first(appeal_code ORDER BY reference_period_start, appeal_code NULLS LAST) FILTER (WHERE appeal_code IS NOT NULL) AS appeal_code,
    coalesce(sum(requirements_usd), 0) AS requirements_usd,
    coalesce(sum(funding_usd), 0) AS funding_usd
  FROM ff
  WHERE y BETWEEN 2022 AND 2026 AND lower(appeal_type) LIKE '%humanitarian%'
  GROUP BY 1, 2),
hrp2 AS (
  SELECT *, CASE WHEN requirements_usd <> 0 THEN funding_usd / requirements_usd END AS funding_coverage_pct,
         requirements_usd - funding_usd AS funding_gap_usd FROM hrp),
nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c,
         year(reference_period_start) AS y,
         coalesce(lower(sector_name) LIKE '%intersector%', false) AS inter
  FROM (SELECT DISTINCT * FROM needs_figures)),
inn AS (SELECT * FROM nf WHERE population_status = 'INN' AND y BETWEEN 2022 AND 2026),
inn2 AS (SELECT * FROM inn WHERE inter OR NOT (SELECT coalesce(bool_or(inter), false) FROM inn)),
need AS (
  SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year,
    CAST(first(population ORDER BY coalesce(admin_level, 0), population DESC) AS BIGINT) AS people_in_need
  FROM inn2 WHERE population IS NOT NULL GROUP BY 1, 2),
tg AS (SELECT * FROM nf WHERE population_status = 'TGT' AND admin_level = 0 AND y BETWEEN 2022 AND 2026),
tg2 AS (SELECT * FROM tg WHERE inter OR NOT (SELECT coalesce(bool_or(inter), false) FROM tg)),
tgt AS (
  SELECT iso3c AS iso3, CAST(y AS INTEGER) AS year,
    CAST(coalesce(sum(population), 0) AS BIGINT) AS target_beneficiaries
  FROM tg2 GROUP BY 1, 2),
b2b AS (
  SELECT h.iso3, h.year, t.target_beneficiaries, t.target_beneficiaries / h.funding_usd AS b2b_ratio, 1 AS project_count
  FROM hrp2 h JOIN tgt t USING (iso3, year)
  WHERE h.funding_usd > 0 AND t.target_beneficiaries > 0),
thr AS (SELECT coalesce(quantile_cont(b2b_ratio, 0.25), 0) AS t FROM b2b),
facts AS (
  SELECT c.*, coalesce(h.has_hrp, false) AS has_hrp, h.appeal_type, h.appeal_code,
    coalesce(h.requirements_usd, 0) AS requirements_usd, coalesce(h.funding_usd, 0) AS funding_usd,
    coalesce(h.funding_gap_usd, 0) AS funding_gap_usd, coalesce(h.funding_coverage_pct, 0) AS funding_coverage_pct,
    nd.people_in_need, CAST(coalesce(b.target_beneficiaries, 0) AS BIGINT) AS target_beneficiaries,
    coalesce(b.b2b_ratio, 0) AS b2b_ratio, CAST(coalesce(b.project_count, 0) AS INTEGER) AS project_count
  FROM crises c
  LEFT JOIN hrp2 h ON c.iso3 = h.iso3 AND c.year = h.year
  LEFT JOIN need nd ON c.iso3 = nd.iso3 AND c.year = nd.year
  LEFT JOIN b2b b ON c.iso3 = b.iso3 AND c.year = b.year),
st AS (
  SELECT *,
    CASE WHEN NOT has_hrp THEN 'NO_HRP'
         WHEN funding_coverage_pct < 0.5 THEN 'UNDERFUNDED'
         WHEN (SELECT t FROM thr) > 0 AND b2b_ratio < (SELECT t FROM thr) THEN 'INEFFICIENT'
         ELSE 'ADEQUATE' END AS funding_state,
    CASE WHEN people_in_need > 0 THEN least(greatest(target_beneficiaries / people_in_need, 0), 1) ELSE 0 END AS coverage_ratio
  FROM facts),
st2 AS (SELECT *, acaps_severity * (1 - coverage_ratio) AS oversight_score FROM st)

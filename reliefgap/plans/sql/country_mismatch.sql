-- Need against funding per country: ranks, mismatch score and need band.
WITH nf AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c
  FROM (SELECT DISTINCT * FROM needs_figures)),
inn AS (SELECT * FROM nf WHERE population_status = 'INN' AND sector_code = 'Intersectoral'
          AND admin_level IS NOT NULL AND reference_period_start IS NOT NULL),
best AS (
  SELECT iso3c, reference_period_start, admin_level,
    rank() OVER (PARTITION BY iso3c ORDER BY reference_period_start DESC, admin_level) AS r
  FROM (SELECT DISTINCT iso3c, reference_period_start, admin_level FROM inn)),
need AS (
  SELECT i.iso3c AS iso3, CAST(sum(i.population) AS BIGINT) AS people_in_need
  FROM inn i JOIN best b USING (iso3c, reference_period_start, admin_level) WHERE b.r = 1 GROUP BY 1),
names AS (SELECT iso3c AS iso3, min(location_name) AS country FROM inn GROUP BY 1),
sectors AS (
  SELECT iso3c AS iso3, CAST(count(DISTINCT sector_code) AS BIGINT) AS sector_count
  FROM nf WHERE population_status = 'INN' AND sector_code <> 'Intersectoral' GROUP BY 1),
ff AS (
  SELECT *, upper(regexp_replace(location_code, '^\s+|\s+$', '', 'g')) AS iso3c, year(reference_period_start) AS y
  FROM (SELECT DISTINCT * FROM funding_flows)),
fund AS (
  SELECT iso3c AS iso3, sum(funding_usd) AS total_funding, sum(requirements_usd) AS total_requirements,
    avg(funding_pct) AS avg_funding_pct
  FROM ff WHERE y = (SELECT max(y) FROM ff WHERE y <= 2026) GROUP BY 1),
j AS (
  SELECT n.iso3, nm.country, n.people_in_need, s.sector_count,
    coalesce(f.total_funding, 0) AS total_funding, coalesce(f.total_requirements, 0) AS total_requirements,
    coalesce(f.avg_funding_pct, 0) AS avg_funding_pct
  FROM need n JOIN names nm USING (iso3) LEFT JOIN sectors s USING (iso3) LEFT JOIN fund f USING (iso3)),
k AS (
  SELECT *,
    CASE WHEN people_in_need > 0 THEN total_funding / people_in_need ELSE 0 END AS funding_per_capita,
    CASE WHEN total_requirements > 0 THEN total_funding / total_requirements ELSE 0 END AS coverage_ratio
  FROM j),
r AS (
  SELECT *,
    CAST(rank() OVER (ORDER BY people_in_need DESC NULLS LAST) AS INTEGER) AS severity_rank,
    CAST(rank() OVER (ORDER BY funding_per_capita DESC NULLS LAST) AS INTEGER) AS funding_rank,
    count(*) OVER () AS n_rows,
    percent_rank() OVER (ORDER BY people_in_need ASC NULLS FIRST) AS pr
  FROM k)
SELECT iso3, country, people_in_need, sector_count, total_funding, total_requirements, avg_funding_pct,
  funding_per_capita, coverage_ratio, severity_rank, funding_rank,
  (funding_rank - severity_rank) / n_rows AS mismatch_score,
  CASE WHEN pr >= 0.9 THEN 5.0 WHEN pr >= 0.75 THEN 4.0 WHEN pr >= 0.5 THEN 3.0
       WHEN pr >= 0.25 THEN 2.0 ELSE 1.0 END AS severity
FROM r

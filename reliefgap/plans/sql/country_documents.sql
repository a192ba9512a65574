-- One retrieval document per country (reads country_mismatch).
SELECT iso3 AS id,
  'Country: ' || coalesce(country, '') || ' (ISO3: ' || iso3 || '). People in need: ' ||
  format('{:,.0f}', coalesce(CAST(people_in_need AS DOUBLE), 0)) ||
  '. Total funding received: $' || format('{:,.0f}', coalesce(total_funding, 0)) ||
  '. Funding per capita: $' || format('{:.2f}', coalesce(funding_per_capita, 0)) ||
  '. Coverage ratio (funding/requirements): ' || format('{:.1f}', coalesce(coverage_ratio, 0) * 100) ||
  '%. Severity score: ' || format('{:.1f}', coalesce(severity, 0)) ||
  '/5. Mismatch score: ' || format('{:.3f}', coalesce(mismatch_score, 0)) ||
  ' (positive = underfunded relative to need). Severity rank: ' || coalesce(CAST(severity_rank AS VARCHAR), 'N/A') ||
  '. Funding rank: ' || coalesce(CAST(funding_rank AS VARCHAR), 'N/A') ||
  '. Number of humanitarian sectors active: ' || coalesce(CAST(sector_count AS VARCHAR), 'N/A') || '.' AS text,
  iso3 AS location_code, country AS country_name, severity, mismatch_score
FROM country_mismatch

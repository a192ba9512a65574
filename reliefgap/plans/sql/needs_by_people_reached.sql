-- Unfunded needs by people reached per dollar (reads allocated and humanitarian_funding).
WITH budgets AS (SELECT iso3, year, cluster, sum(requested_funds) AS budget, sum(target_beneficiaries) AS people FROM allocated GROUP BY ALL),
open AS (SELECT b.*, 1 - greatest(least(coalesce(funding_coverage_pct, 0.0), 1.0), 0.0) AS missing FROM budgets b LEFT JOIN humanitarian_funding USING (iso3, year))
SELECT year, CAST(row_number() OVER w AS INTEGER) AS position, iso3, cluster, budget * missing AS unfunded_usd, people * missing AS people_unreached,
  people / budget AS people_per_dollar, sum(budget * missing) OVER w AS cumulative_usd, sum(people * missing) OVER w AS cumulative_people
FROM open WHERE budget * missing > 0 AND people * missing > 0
WINDOW w AS (PARTITION BY year ORDER BY people / budget DESC, iso3, cluster ROWS UNBOUNDED PRECEDING)

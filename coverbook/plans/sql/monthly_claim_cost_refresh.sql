-- Monthly claim cost, with the part reported after the month's first yearly load.
WITH loaded AS (
  SELECT year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month, claim_amount,
         year(reported_at)::INT AS load_year,
         min(load_year) OVER (PARTITION BY claim_year, claim_month) AS earliest
  FROM claims
)
SELECT claim_year, claim_month, count(*) AS claim_count,
       coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS total_claim_cost,
       min(load_year) AS first_load, max(load_year) AS last_load,
       coalesce(sum(claim_amount) FILTER (load_year > earliest), 0)::DECIMAL(28, 2) AS restated_cost
FROM loaded
GROUP BY 1, 2

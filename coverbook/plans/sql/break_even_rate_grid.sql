-- The annual rate that just pays each tenure's claims as they grow.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), tenures AS (
  SELECT tenure_years, count(*) * tenure_years AS policy_years,
         coalesce(sum(premium), 0) AS premium, sum(cost) AS cost,
         unnest(range(6))::INT AS year_index
  FROM book
  WHERE tenure_years >= 1
  GROUP BY tenure_years
)
SELECT tenure_years, year_index,
       premium::DOUBLE / policy_years AS current_rate,
       cost::DOUBLE * pow(1.05, year_index) / policy_years AS break_even_rate,
       break_even_rate / nullif(current_rate, 0) AS rate_factor,
       cost * pow(21, year_index)::INT > premium * pow(20, year_index)::INT AS loses_money
FROM tenures

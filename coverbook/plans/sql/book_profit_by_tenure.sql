-- All premium less claims, per tenure.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT tenure_years,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_claim_cost,
       (total_premium - total_claim_cost)::DECIMAL(28, 2) AS profit
FROM book
GROUP BY 1

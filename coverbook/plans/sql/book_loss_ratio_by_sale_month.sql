-- Claim cost over all premium, per month of sale in 2024.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT month(purchase_date)::INT AS purchase_month,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_claim_cost,
       total_claim_cost::DOUBLE / nullif(total_premium, 0)::DOUBLE AS loss_ratio
FROM book
WHERE year(purchase_date) = 2024
GROUP BY 1

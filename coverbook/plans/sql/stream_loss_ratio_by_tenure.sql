-- Both loss ratios per tenure.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT tenure_years, sum(claims)::BIGINT AS claim_count,
       sum(cost)::DECIMAL(28, 2) AS total_claim_cost,
       total_claim_cost::DOUBLE / nullif(sum(premium), 0)::DOUBLE AS book_ratio,
       total_claim_cost::DOUBLE / nullif(sum(premium::DECIMAL(28, 2) * claims), 0)::DOUBLE
         AS claimant_ratio
FROM book
GROUP BY 1

-- Claimed and claim-free policies and the liability, per tenure.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT tenure_years, count(*) FILTER (claims > 0) AS claimed_policies,
       count(*) FILTER (claims = 0) AS unclaimed_policies,
       (10000 * unclaimed_policies)::DECIMAL(28, 2) AS liability
FROM book
GROUP BY 1

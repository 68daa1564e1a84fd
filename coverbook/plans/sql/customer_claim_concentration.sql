-- Customers ranked by claim cost, with the running share.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), customers AS (
  SELECT customer_id, count(*) AS policy_count, sum(claims)::BIGINT AS claim_count,
         coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
         coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_claim_cost
  FROM book
  GROUP BY 1
)
SELECT *, (total_premium - total_claim_cost)::DECIMAL(28, 2) AS profit,
       row_number() OVER ranking AS cost_rank,
       (sum(total_claim_cost) OVER ranking)::DOUBLE
         / nullif(sum(total_claim_cost) OVER (), 0)::DOUBLE AS cumulative_share
FROM customers
WINDOW ranking AS (ORDER BY total_claim_cost DESC, customer_id)

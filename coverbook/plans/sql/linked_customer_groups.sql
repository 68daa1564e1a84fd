-- Groups of customers, found by passing the lowest id along shared vehicles.
WITH RECURSIVE labels(customer_id, group_id) USING KEY (customer_id) AS (
  SELECT DISTINCT customer_id, customer_id FROM policies
  UNION ALL
  SELECT p.customer_id, min(offered.group_id)
  FROM (
    SELECT vehicle_id, min(group_id) AS group_id
    FROM labels JOIN policies USING (customer_id)
    GROUP BY 1
  ) offered
  JOIN policies p USING (vehicle_id)
  JOIN recurring.labels held ON held.customer_id = p.customer_id
  WHERE offered.group_id < held.group_id
  GROUP BY 1
), book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), totals AS (
  SELECT group_id, count(DISTINCT customer_id) AS group_size,
         coalesce(sum(premium), 0)::DECIMAL(28, 2) AS group_premium,
         sum(cost)::DECIMAL(28, 2) AS group_claim_cost
  FROM labels JOIN book USING (customer_id)
  GROUP BY 1
)
SELECT customer_id, totals.* FROM labels JOIN totals USING (group_id)

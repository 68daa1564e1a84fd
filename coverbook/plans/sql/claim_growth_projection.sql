-- The book under 5% yearly claim growth.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), totals AS (
  SELECT coalesce(sum(premium), 0)::DOUBLE AS premium, coalesce(sum(cost), 0)::DOUBLE AS cost,
         unnest(range(6))::INT AS year_index
  FROM book
)
SELECT year_index,
       cost * pow(1.05, year_index) AS claim_cost,
       claim_cost / nullif(premium, 0) AS loss_ratio,
       premium - claim_cost AS profit
FROM totals

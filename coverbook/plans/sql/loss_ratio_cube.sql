-- Book totals for every subset of tenure, sale year and sale month.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), sales AS (
  SELECT *, year(purchase_date)::INT AS purchase_year, month(purchase_date)::INT AS purchase_month
  FROM book
)
SELECT grouping(tenure_years, purchase_year, purchase_month)::INT AS total_level,
       tenure_years, purchase_year, purchase_month,
       count(*) AS policy_count,
       sum(claims)::BIGINT AS claim_count,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS total_claim_cost,
       total_claim_cost::DOUBLE / nullif(total_premium, 0)::DOUBLE AS loss_ratio
FROM sales
GROUP BY CUBE (tenure_years, purchase_year, purchase_month)
HAVING count(*) > 0

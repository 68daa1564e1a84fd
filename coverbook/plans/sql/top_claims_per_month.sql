-- Each month's ten largest claims.
WITH ranked AS (
  SELECT *, date_trunc('month', claim_date)::DATE AS month_start,
         row_number() OVER (
           PARTITION BY month_start
           ORDER BY claim_amount DESC, claim_date, customer_id, vehicle_id NULLS LAST
         )::INT AS place,
         sum(claim_amount) OVER (PARTITION BY month_start) AS month_cost
  FROM claims
  WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL
)
SELECT month_start, place, customer_id, vehicle_id, claim_date, claim_amount, tenure_years, premium,
       claim_amount::DOUBLE / nullif(month_cost, 0)::DOUBLE AS month_share
FROM ranked LEFT JOIN policies USING (customer_id, vehicle_id)
WHERE place <= 10

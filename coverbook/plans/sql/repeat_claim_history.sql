-- Each policy's dated claims in order, with gaps and running cost.
SELECT customer_id, vehicle_id, row_number() OVER history AS claim_number, claim_date, claim_amount,
       (claim_date - lag(claim_date) OVER history)::INT AS days_since_previous,
       coalesce(sum(claim_amount) OVER history, 0)::DECIMAL(28, 2) AS running_cost,
       running_cost > premium AS exceeds_premium
FROM claims JOIN policies USING (customer_id, vehicle_id)
WHERE claim_date IS NOT NULL
WINDOW history AS (
  PARTITION BY customer_id, vehicle_id
  ORDER BY claim_date, claim_amount NULLS LAST
  ROWS UNBOUNDED PRECEDING
)

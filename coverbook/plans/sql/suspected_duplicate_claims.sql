-- Bills that recur on one day or within a week.
WITH bills AS (
  SELECT customer_id, vehicle_id, claim_amount, claim_date, count(*) AS claim_count
  FROM claims
  WHERE vehicle_id IS NOT NULL AND claim_date IS NOT NULL AND claim_amount > 0
  GROUP BY ALL
), compared AS (
  SELECT *,
         (SELECT max(e.claim_date) FROM bills e
          WHERE e.customer_id = b.customer_id AND e.vehicle_id = b.vehicle_id
            AND e.claim_amount = b.claim_amount AND b.claim_date - e.claim_date BETWEEN 1 AND 7
         ) AS previous_date
  FROM bills b
)
SELECT *,
       (claim_amount::DECIMAL(28, 2) * (claim_count - (previous_date IS NULL)::INT))::DECIMAL(28, 2)
         AS suspect_cost
FROM compared
WHERE previous_date IS NOT NULL OR claim_count > 1

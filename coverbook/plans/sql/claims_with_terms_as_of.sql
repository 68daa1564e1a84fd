-- Every claim with the terms that held when it was reported.
WITH effective AS (
  SELECT *
  FROM policy_changes
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, vehicle_id, changed_at ORDER BY change_id DESC
  ) = 1
)
SELECT c.customer_id, c.vehicle_id, claim_date, claim_amount, reported_at,
       CASE WHEN cancelled THEN 'cancelled' WHEN NOT cancelled THEN 'changed'
            WHEN p.customer_id IS NOT NULL THEN 'booked' ELSE 'unknown' END AS state,
       change_id,
       CASE WHEN change_id IS NULL THEN p.tenure_years ELSE e.tenure_years END AS tenure_years,
       CASE WHEN change_id IS NULL THEN p.premium ELSE e.premium END AS premium
FROM claims c
ASOF LEFT JOIN effective e
  ON e.customer_id = c.customer_id AND e.vehicle_id = c.vehicle_id AND reported_at >= changed_at
LEFT JOIN policies p ON p.customer_id = c.customer_id AND p.vehicle_id = c.vehicle_id

-- Cancellations with the claims reported in the 720 hours before them.
WITH cancellations AS (
  SELECT DISTINCT change_id, customer_id, vehicle_id, changed_at FROM policy_changes WHERE cancelled
)
SELECT change_id, customer_id, vehicle_id, changed_at, count(*) AS claim_count,
       coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS claim_cost,
       max(reported_at) AS last_reported_at
FROM cancellations JOIN claims USING (customer_id, vehicle_id)
WHERE reported_at BETWEEN changed_at - INTERVAL 720 HOUR AND changed_at
GROUP BY 1, 2, 3, 4

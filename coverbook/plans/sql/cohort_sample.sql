-- The drawn 30% of the purchase-day cohort, with each policy's claims.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT * EXCLUDE (claims, cost), claims AS claim_count, cost::DECIMAL(28, 2) AS claim_cost
FROM book
WHERE day(purchase_date) IN (7, 14, 21, 28)
  AND ('0x' || md5(concat_ws('|', 42, 'anchor', customer_id, vehicle_id))[1:8])::BIGINT
      < 1288490188

-- The term rule's claims.
SELECT customer_id, vehicle_id, 2 AS claim_type,
       DATE '2026-01-01' + (
         ('0x' || md5(concat_ws('|', 42, 'window_day', customer_id, vehicle_id))[1:8])::BIGINT % 59
       )::INT AS claim_date,
       10000::DECIMAL(18, 2) AS claim_amount
FROM policies
WHERE tenure_years = 4
  AND ('0x' || md5(concat_ws('|', 42, 'window', customer_id, vehicle_id))[1:8])::BIGINT
      < 429496729

-- The defect rule's claims.
SELECT customer_id, vehicle_id, 1 AS claim_type, start_date AS claim_date,
       10000::DECIMAL(18, 2) AS claim_amount
FROM policies
WHERE day(purchase_date) IN (7, 14, 21, 28)
  AND ('0x' || md5(concat_ws('|', 42, 'anchor', customer_id, vehicle_id))[1:8])::BIGINT
      < 1288490188

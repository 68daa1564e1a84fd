-- The claims of both rules.
WITH derived AS (
  SELECT customer_id, vehicle_id, 1 AS claim_type, start_date AS claim_date,
         10000::DECIMAL(18, 2) AS claim_amount
  FROM policies
  WHERE day(purchase_date) IN (7, 14, 21, 28)
    AND ('0x' || md5(concat_ws('|', 42, 'anchor', customer_id, vehicle_id))[1:8])::BIGINT
        < 1288490188
  UNION ALL
  SELECT customer_id, vehicle_id, 2 AS claim_type,
         DATE '2026-01-01' + (
           ('0x' || md5(concat_ws('|', 42, 'window_day', customer_id, vehicle_id))[1:8])::BIGINT
           % 59
         )::INT AS claim_date,
         10000::DECIMAL(18, 2) AS claim_amount
  FROM policies
  WHERE tenure_years = 4
    AND ('0x' || md5(concat_ws('|', 42, 'window', customer_id, vehicle_id))[1:8])::BIGINT
        < 429496729
)
SELECT *, year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month
FROM derived

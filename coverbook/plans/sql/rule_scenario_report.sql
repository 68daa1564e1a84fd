-- The book's results per tenure if it claimed by the two rules.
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
), book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN derived c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
)
SELECT tenure_years, count(*) AS policy_count, sum(claims)::BIGINT AS claim_count,
       sum(cost)::DECIMAL(28, 2) AS claim_cost,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
       claim_cost::DOUBLE / nullif(total_premium, 0)::DOUBLE AS book_ratio,
       claim_cost::DOUBLE / nullif(sum(premium::DECIMAL(28, 2) * claims), 0)::DOUBLE
         AS claimant_ratio,
       (total_premium - claim_cost)::DECIMAL(28, 2) AS profit,
       (10000 * count(*) FILTER (claims = 0))::DECIMAL(28, 2) AS liability
FROM book
GROUP BY 1

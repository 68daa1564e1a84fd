-- The twelve portfolio reports on the planned book and its rule claims.
WITH numbered AS (
  SELECT customer_id, vehicle_id, row_number() OVER (ORDER BY customer_id, vehicle_id) AS seq,
         count(*) OVER () AS n
  FROM vehicles
), planned AS (
  SELECT customer_id, vehicle_id,
         CASE WHEN 10 * seq <= 2 * n THEN 1 WHEN 10 * seq <= 5 * n THEN 2
              WHEN 10 * seq <= 9 * n THEN 3 ELSE 4 END AS tenure_years,
         DATE '2024-01-01' + ((seq - 1) // greatest(n // 365, 1))::INT AS purchase_date,
         purchase_date + 365 AS start_date,
         (purchase_date + 365 + to_months(12 * tenure_years))::DATE AS end_date,
         (100 * tenure_years)::DECIMAL(18, 2) AS premium,
         seq
  FROM numbered
), derived AS (
  SELECT customer_id, vehicle_id, 1 AS claim_type, start_date AS claim_date,
         10000::DECIMAL(18, 2) AS claim_amount
  FROM planned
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
  FROM planned
  WHERE tenure_years = 4
    AND ('0x' || md5(concat_ws('|', 42, 'window', customer_id, vehicle_id))[1:8])::BIGINT
        < 429496729
), pairs AS (
  SELECT * FROM derived JOIN planned USING (customer_id, vehicle_id)
), rate AS (
  SELECT sum(premium)::DOUBLE / nullif(365 * sum(tenure_years), 0)::DOUBLE AS daily,
         sum(DATE '2026-02-28' - purchase_date)::DOUBLE AS elapsed
  FROM planned
)
SELECT 'written_premium' AS report, 'all' AS segment, sum(premium)::DOUBLE AS value
FROM planned WHERE year(purchase_date) = 2024
UNION ALL
SELECT 'monthly_claim_cost', coalesce(strftime(claim_date, '%Y-%m'), 'unknown'),
       sum(claim_amount)::DOUBLE
FROM derived GROUP BY 2
UNION ALL
SELECT 'ratio_by_tenure', coalesce(tenure_years::VARCHAR, 'unknown'),
       sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE
FROM pairs GROUP BY 2
UNION ALL
SELECT 'ratio_by_sale_month', month(purchase_date)::VARCHAR,
       sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE
FROM pairs WHERE year(purchase_date) = 2024 GROUP BY 2
UNION ALL
SELECT 'ratio_by_month_all_years', coalesce(month(purchase_date)::VARCHAR, 'unknown'),
       sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE
FROM pairs GROUP BY 2
UNION ALL
SELECT 'portfolio_ratio', 'all', sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE
FROM pairs
UNION ALL
SELECT 'stressed_ratio', 'all', 1.05 * sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE
FROM pairs
UNION ALL
SELECT 'profit_by_tenure', coalesce(tenure_years::VARCHAR, 'unknown'),
       (sum(premium) - sum(claim_amount))::DOUBLE
FROM pairs GROUP BY 2
UNION ALL
SELECT 'liability', 'all', (10000 * count(*))::DOUBLE
FROM planned ANTI JOIN derived USING (customer_id, vehicle_id)
UNION ALL
SELECT 'daily_premium', 'all', daily FROM rate
UNION ALL
SELECT 'monthly_premium', 'all', 30 * daily FROM rate
UNION ALL
SELECT 'earned_premium', 'all', daily * elapsed FROM rate

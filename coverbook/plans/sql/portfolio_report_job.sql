-- The twelve portfolio reports on the booked policies and claims.
WITH pairs AS (
  SELECT * FROM claims JOIN policies USING (customer_id, vehicle_id)
), rate AS (
  SELECT sum(premium)::DOUBLE / nullif(365 * sum(tenure_years), 0)::DOUBLE AS daily,
         sum(DATE '2026-02-28' - purchase_date)::DOUBLE AS elapsed
  FROM policies
)
SELECT 'written_premium' AS report, 'all' AS segment, sum(premium)::DOUBLE AS value
FROM policies WHERE year(purchase_date) = 2024
UNION ALL
SELECT 'monthly_claim_cost', coalesce(strftime(claim_date, '%Y-%m'), 'unknown'),
       sum(claim_amount)::DOUBLE
FROM claims GROUP BY 2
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
FROM policies ANTI JOIN claims USING (customer_id, vehicle_id)
UNION ALL
SELECT 'daily_premium', 'all', daily FROM rate
UNION ALL
SELECT 'monthly_premium', 'all', 30 * daily FROM rate
UNION ALL
SELECT 'earned_premium', 'all', daily * elapsed FROM rate

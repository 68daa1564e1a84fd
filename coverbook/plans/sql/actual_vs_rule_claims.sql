-- Booked claims beside the rules' expected values.
WITH expectations AS (
  SELECT 1 AS claim_type, date_trunc('month', start_date)::DATE AS month_start,
         0.3::DOUBLE AS chance
  FROM policies WHERE day(purchase_date) IN (7, 14, 21, 28) AND start_date IS NOT NULL
  UNION ALL
  SELECT 2, DATE '2026-01-01', 0.1::DOUBLE * 31 / 59 FROM policies WHERE tenure_years = 4
  UNION ALL
  SELECT 2, DATE '2026-02-01', 0.1::DOUBLE * 28 / 59 FROM policies WHERE tenure_years = 4
), expected AS (
  SELECT claim_type, month_start, sum(chance) AS chances FROM expectations GROUP BY 1, 2
), actual AS (
  SELECT claim_type, date_trunc('month', claim_date)::DATE AS month_start,
         count(*) AS booked, sum(claim_amount) AS cost
  FROM claims
  WHERE claim_type IN (1, 2) AND claim_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT claim_type, month_start,
       coalesce(chances, 0) AS expected_claims, 10000 * expected_claims AS expected_cost,
       coalesce(booked, 0) AS actual_claims, coalesce(cost, 0)::DECIMAL(28, 2) AS actual_cost,
       actual_cost::DOUBLE / nullif(expected_cost, 0) AS cost_ratio
FROM expected FULL JOIN actual USING (claim_type, month_start)

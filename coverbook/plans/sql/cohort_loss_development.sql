-- Each sale month's cumulative cost and loss ratio by age.
WITH sold AS (
  SELECT *, date_trunc('month', purchase_date)::DATE AS sale_month
  FROM policies
  WHERE purchase_date <= DATE '2026-02-28'
), ages AS (
  SELECT sale_month, coalesce(sum(premium), 0)::DECIMAL(28, 2) AS cohort_premium,
         unnest(range(date_diff('month', sale_month, DATE '2026-03-01')))::INT AS age_months
  FROM sold
  GROUP BY sale_month
), aged_claims AS (
  SELECT sale_month, claim_amount,
         date_diff('month', sale_month, date_trunc('month', claim_date)) AS age
  FROM claims JOIN sold USING (customer_id, vehicle_id)
  WHERE claim_date <= DATE '2026-02-28'
)
SELECT a.sale_month, age_months, cohort_premium,
       coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS cumulative_cost,
       cumulative_cost::DOUBLE / nullif(cohort_premium, 0)::DOUBLE AS loss_ratio
FROM ages a LEFT JOIN aged_claims c ON c.sale_month = a.sale_month AND age <= age_months
GROUP BY 1, 2, 3

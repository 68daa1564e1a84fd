-- Claim cost over the premium earned day by day, per tenure and month.
WITH earning AS (
  SELECT * FROM policies WHERE start_date IS NOT NULL AND tenure_years >= 1
), earning_days AS (
  SELECT tenure_years, coalesce(sum(premium), 0) AS premium,
         start_date + unnest(range(
           least(365 * tenure_years::BIGINT, DATE '2026-03-01' - start_date)
         ))::INT AS on_day
  FROM earning
  GROUP BY tenure_years, start_date
), entries AS (
  SELECT tenure_years, on_day, premium, NULL AS cost FROM earning_days
  UNION ALL
  SELECT tenure_years, claim_date, 0, claim_amount
  FROM claims JOIN earning USING (customer_id, vehicle_id)
  WHERE claim_date <= DATE '2026-02-28'
)
SELECT tenure_years, date_trunc('month', on_day)::DATE AS month_start,
       sum(premium)::DOUBLE / (365 * tenure_years::BIGINT) AS earned_premium,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost,
       claim_cost::DOUBLE / nullif(earned_premium, 0) AS loss_ratio
FROM entries
GROUP BY 1, 2

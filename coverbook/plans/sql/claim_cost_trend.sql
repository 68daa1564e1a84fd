-- A gapless monthly series with running sums and growth on the year before.
WITH months AS (
  SELECT unnest(generate_series(
           date_trunc('month', min(claim_date)), max(claim_date), INTERVAL 1 MONTH
         ))::DATE AS month_start
  FROM claims
), series AS (
  SELECT month_start, count(claim_date) AS claim_count,
         coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS claim_cost
  FROM months LEFT JOIN claims ON date_trunc('month', claim_date) = month_start
  GROUP BY 1
)
SELECT *,
       (sum(claim_cost) OVER (PARTITION BY year(month_start) ORDER BY month_start))::DECIMAL(28, 2)
         AS year_to_date_cost,
       (sum(claim_cost) OVER (ORDER BY month_start ROWS 11 PRECEDING))::DECIMAL(28, 2)
         AS trailing_12_cost,
       claim_cost::DOUBLE / nullif(lag(claim_cost, 12) OVER (ORDER BY month_start), 0)::DOUBLE
         AS yearly_factor
FROM series

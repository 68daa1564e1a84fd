-- Each claim month's cost by months until the report.
WITH known AS (
  SELECT date_trunc('month', claim_date)::DATE AS claim_month, claim_amount,
         greatest(date_diff('month', claim_month, date_trunc('month', reported_at)), 0)
           AS lag_months
  FROM claims
  WHERE claim_date <= DATE '2026-02-28' AND reported_at::DATE <= DATE '2026-02-28'
), lags AS (
  SELECT claim_month,
         unnest(range(date_diff('month', claim_month, DATE '2026-03-01'))) AS lag_months
  FROM (SELECT DISTINCT claim_month FROM known)
), triangle AS (
  SELECT claim_month, lag_months, count(known.lag_months) AS claim_count,
         coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS claim_cost,
         (sum(claim_cost) OVER (PARTITION BY claim_month ORDER BY lag_months))::DECIMAL(28, 2)
           AS cumulative_cost
  FROM lags LEFT JOIN known USING (claim_month, lag_months)
  GROUP BY 1, 2
)
SELECT * REPLACE (lag_months::INT AS lag_months) FROM triangle

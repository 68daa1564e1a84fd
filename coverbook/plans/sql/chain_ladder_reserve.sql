-- Each claim month's reported cost, grown by the factors of the lags still ahead.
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
), factors AS (
  SELECT a.lag_months AS step,
         coalesce(sum(b.cumulative_cost)::DOUBLE / nullif(sum(a.cumulative_cost), 0)::DOUBLE, 1)
           AS factor
  FROM triangle a
  JOIN triangle b ON b.claim_month = a.claim_month AND b.lag_months = a.lag_months + 1
  GROUP BY 1
)
SELECT claim_month, cumulative_cost AS reported_cost,
       coalesce(product(factor), 1) AS development_factor,
       reported_cost::DOUBLE * development_factor AS ultimate_cost,
       ultimate_cost - reported_cost::DOUBLE AS reserve
FROM triangle LEFT JOIN factors ON step >= lag_months
WHERE lag_months = date_diff('month', claim_month, DATE '2026-02-01')
GROUP BY 1, 2

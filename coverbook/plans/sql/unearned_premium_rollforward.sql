-- The unearned premium balance, with every policy valued at every month end.
WITH months AS (
  SELECT last_day(unnest(generate_series(
           date_trunc('month', min(purchase_date)), DATE '2026-02-01', INTERVAL 1 MONTH
         ))) AS month_end
  FROM policies
), priced AS (
  SELECT *, (coalesce(premium, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
         365 * tenure_years::BIGINT AS term
  FROM policies
), valuations AS (
  SELECT month_end, purchase_date, cents,
         CASE WHEN start_date IS NOT NULL AND tenure_years >= 1
              THEN cents * least(greatest(month_end - start_date, 0), term) // term
              ELSE 0 END AS earned
  FROM months LEFT JOIN priced ON purchase_date <= month_end
), balances AS (
  SELECT month_end,
         coalesce(sum(cents) FILTER (last_day(purchase_date) = month_end), 0) AS sold,
         coalesce(sum(cents - earned), 0) AS balance,
         lag(balance, 1, 0) OVER (ORDER BY month_end) AS brought_forward
  FROM valuations
  GROUP BY month_end
)
SELECT month_end,
       (brought_forward::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS opening,
       (sold::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS written,
       ((brought_forward + sold - balance)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS earned,
       (balance::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS closing
FROM balances

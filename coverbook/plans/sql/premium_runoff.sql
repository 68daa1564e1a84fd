-- The unearned premium in 46 equal months; the last takes what is left.
WITH priced AS (
  SELECT *, (coalesce(premium, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
         365 * tenure_years::BIGINT AS term
  FROM policies
), earnings AS (
  SELECT cents,
         CASE WHEN start_date IS NOT NULL AND tenure_years >= 1
              THEN cents * least(greatest(DATE '2026-02-28' - start_date, 0), term) // term
              ELSE 0 END AS earned
  FROM priced
), months AS (
  SELECT coalesce(sum(cents - earned), 0) AS unearned, unnest(range(1, 47))::INT AS month_index
  FROM earnings
)
SELECT month_index,
       (DATE '2026-02-01' + to_months(month_index))::DATE AS month_start,
       ((CASE WHEN month_index < 46 THEN unearned // 46 ELSE unearned - 45 * (unearned // 46) END
        )::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS expected_premium
FROM months

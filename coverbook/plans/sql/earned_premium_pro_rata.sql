-- Earned and unearned premium, cut to the cent per policy.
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
)
SELECT (coalesce(sum(earned), 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS earned_premium,
       (coalesce(sum(cents - earned), 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS unearned_premium
FROM earnings

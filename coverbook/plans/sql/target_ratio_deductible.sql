-- The smallest deductible that meets each target, by bisection on whole cents.
WITH RECURSIVE sizes AS (
  SELECT tenure_years, (claim_amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents
  FROM claims JOIN policies USING (customer_id, vehicle_id)
), targets AS (
  SELECT tenure_years, coalesce(sum(premium), 0)::DECIMAL(28, 2) AS total_premium,
         unnest([50, 75, 100]) AS target_pct
  FROM policies
  GROUP BY tenure_years
), search AS (
  SELECT *, 0::HUGEINT AS low, 1000000000000000000::HUGEINT AS high
  FROM targets
  UNION ALL
  SELECT tenure_years, total_premium, target_pct,
         CASE WHEN enough THEN low ELSE middle + 1 END, CASE WHEN enough THEN middle ELSE high END
  FROM (
    SELECT t.tenure_years, total_premium, target_pct, low, high, (low + high) // 2 AS middle,
           coalesce(sum(greatest(cents - (low + high) // 2, 0)), 0) * 100
             <= (total_premium * 100)::HUGEINT * target_pct AS enough
    FROM search t LEFT JOIN sizes s ON s.tenure_years IS NOT DISTINCT FROM t.tenure_years
    WHERE low < high
    GROUP BY t.tenure_years, total_premium, target_pct, low, high
  )
)
SELECT t.tenure_years, target_pct, total_premium,
       CASE WHEN total_premium >= 0 THEN (low::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2) END
         AS deductible,
       CASE WHEN total_premium >= 0
            THEN (sum(greatest(cents - low, 0))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) END
         AS net_claim_cost
FROM search t LEFT JOIN sizes s ON s.tenure_years IS NOT DISTINCT FROM t.tenure_years
WHERE low = high
GROUP BY t.tenure_years, target_pct, total_premium, low

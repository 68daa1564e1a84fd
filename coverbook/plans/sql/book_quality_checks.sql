-- The rows that fail each check.
SELECT 'policy_missing_value' AS check_name, count(*) AS rows_checked, count(*) FILTER (
  tenure_years IS NULL OR purchase_date IS NULL OR start_date IS NULL OR end_date IS NULL
  OR premium IS NULL
) AS rows_failed
FROM policies
UNION ALL
SELECT 'policy_bad_tenure', count(*), count(*) FILTER (tenure_years NOT BETWEEN 1 AND 4)
FROM policies
UNION ALL
SELECT 'policy_bad_premium', count(*), count(*) FILTER (premium <= 0)
FROM policies
UNION ALL
SELECT 'policy_wait_differs', count(*), count(*) FILTER (start_date - purchase_date <> 365)
FROM policies
UNION ALL
SELECT 'policy_term_differs', count(*), count(*) FILTER (
  end_date <> start_date + to_months(12 * tenure_years)
)
FROM policies
UNION ALL
SELECT 'claim_missing_value', count(*), count(*) FILTER (
  vehicle_id IS NULL OR claim_date IS NULL OR claim_amount IS NULL OR claim_type IS NULL
)
FROM claims
UNION ALL
SELECT 'claim_bad_amount', count(*), count(*) FILTER (claim_amount <= 0)
FROM claims
UNION ALL
SELECT 'claim_bad_type', count(*), count(*) FILTER (claim_type NOT IN (1, 2))
FROM claims
UNION ALL
SELECT 'claim_reported_early', count(*), count(*) FILTER (reported_at::DATE < claim_date)
FROM claims
UNION ALL
SELECT 'claim_unmatched', count(*),
       (SELECT count(*) FROM claims ANTI JOIN policies USING (customer_id, vehicle_id))
FROM claims
UNION ALL
SELECT 'claim_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM claims))
FROM claims

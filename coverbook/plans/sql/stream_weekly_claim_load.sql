-- Claims in every seven-day window, per claim type.
WITH windowed AS (
  SELECT *, reported_at::DATE - unnest(range(7))::INT AS window_start FROM claims
)
SELECT window_start, claim_type, count(*) AS claim_count,
       coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS claim_cost,
       max(claim_amount) AS largest_claim
FROM windowed
GROUP BY 1, 2

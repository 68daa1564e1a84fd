-- Nearest-rank percentiles of claim size per claim type, from a full sort.
WITH sorted AS (
  SELECT claim_type, count(*) AS claim_count, list(claim_amount ORDER BY claim_amount) AS amounts
  FROM claims
  WHERE claim_amount IS NOT NULL
  GROUP BY 1
), percentiles AS (
  SELECT claim_type, claim_count,
         amounts[(claim_count * 50 + 99) // 100] AS p50,
         amounts[(claim_count * 90 + 99) // 100] AS p90,
         amounts[(claim_count * 99 + 99) // 100] AS p99,
         amounts[claim_count] AS max_amount
  FROM sorted
)
SELECT *,
       (SELECT coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) FROM claims c
        WHERE c.claim_type IS NOT DISTINCT FROM p.claim_type AND claim_amount > p99) AS tail_cost
FROM percentiles p

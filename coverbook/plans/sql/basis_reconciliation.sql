-- Book premium bridged to claimant premium, and all claims to matched claims.
WITH book AS (
  SELECT p.*, count(c.customer_id) AS claims, coalesce(sum(c.claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
  GROUP BY ALL
), pairs AS (
  SELECT premium, claim_amount FROM claims JOIN policies USING (customer_id, vehicle_id)
), unmatched AS (
  SELECT claim_amount FROM claims ANTI JOIN policies USING (customer_id, vehicle_id)
)
SELECT (SELECT coalesce(sum(premium), 0)::DECIMAL(28, 2) FROM book) AS book_premium,
       (SELECT coalesce(sum(premium), 0)::DECIMAL(28, 2) FROM book WHERE claims = 0)
         AS claim_free_premium,
       (SELECT coalesce(sum(premium::DECIMAL(28, 2) * (claims - 1)), 0)::DECIMAL(28, 2)
        FROM book WHERE claims > 0) AS repeat_premium,
       (SELECT coalesce(sum(premium), 0)::DECIMAL(28, 2) FROM pairs) AS claimant_premium,
       (SELECT coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) FROM claims) AS all_claim_cost,
       (SELECT count(*) FROM unmatched) AS unmatched_claims,
       (SELECT coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) FROM unmatched)
         AS unmatched_claim_cost,
       (SELECT coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) FROM pairs) AS matched_claim_cost

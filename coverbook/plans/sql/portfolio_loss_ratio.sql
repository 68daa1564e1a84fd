-- Claim cost over the claimants' premium.
SELECT sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE AS loss_ratio
FROM claims JOIN policies USING (customer_id, vehicle_id)

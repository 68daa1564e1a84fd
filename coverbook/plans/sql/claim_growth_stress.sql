-- The claimants' loss ratio after one rise of 5% in claim cost.
SELECT sum(claim_amount)::DECIMAL(28, 2) AS current_claim_cost,
       sum(premium)::DECIMAL(28, 2) AS total_premium,
       1.05 * current_claim_cost::DOUBLE AS future_claim_cost,
       future_claim_cost / nullif(total_premium, 0)::DOUBLE AS future_loss_ratio
FROM claims JOIN policies USING (customer_id, vehicle_id)

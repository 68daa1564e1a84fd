-- The claimants' premium less their claims, per tenure.
SELECT tenure_years,
       sum(premium)::DECIMAL(28, 2) AS total_premium,
       sum(claim_amount)::DECIMAL(28, 2) AS total_claim_cost,
       (total_premium - total_claim_cost)::DECIMAL(28, 2) AS profit
FROM claims JOIN policies USING (customer_id, vehicle_id)
GROUP BY 1
ORDER BY 1 NULLS FIRST

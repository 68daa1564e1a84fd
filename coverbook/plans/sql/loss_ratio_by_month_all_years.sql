-- Claim cost over the claimants' premium, per month of sale in any year.
SELECT month(purchase_date)::INT AS purchase_month,
       sum(claim_amount)::DOUBLE / nullif(sum(premium), 0)::DOUBLE AS loss_ratio
FROM claims JOIN policies USING (customer_id, vehicle_id)
GROUP BY 1
ORDER BY 1 NULLS FIRST

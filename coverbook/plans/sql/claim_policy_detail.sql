-- Each claim on a policy sold in 2024.
SELECT customer_id, vehicle_id, tenure_years, month(purchase_date)::INT AS purchase_month,
       claim_amount, premium
FROM claims JOIN policies USING (customer_id, vehicle_id)
WHERE year(purchase_date) = 2024

-- Every matched claim with its policy's terms.
SELECT customer_id, vehicle_id, tenure_years, purchase_date, start_date, end_date, premium,
       day(purchase_date)::INT AS purchase_day, claim_amount, claim_date, claim_type,
       year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month
FROM claims JOIN policies USING (customer_id, vehicle_id)

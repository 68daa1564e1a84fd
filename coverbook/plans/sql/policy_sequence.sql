-- Every policy's position in order of sale.
SELECT customer_id, vehicle_id, purchase_date,
       row_number() OVER (ORDER BY purchase_date NULLS LAST, vehicle_id, customer_id) AS seq
FROM policies

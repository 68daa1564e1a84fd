-- Each vehicle's sale day at the daily quota.
WITH numbered AS (
  SELECT customer_id, vehicle_id, row_number() OVER (ORDER BY customer_id, vehicle_id) AS seq,
         count(*) OVER () AS n
  FROM vehicles
)
SELECT customer_id, vehicle_id, seq,
       DATE '2024-01-01' + ((seq - 1) // greatest(n // 365, 1))::INT AS purchase_date
FROM numbered

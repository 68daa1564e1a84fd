-- One planned policy per vehicle.
WITH numbered AS (
  SELECT customer_id, vehicle_id, row_number() OVER (ORDER BY customer_id, vehicle_id) AS seq,
         count(*) OVER () AS n
  FROM vehicles
)
SELECT customer_id, vehicle_id,
       CASE WHEN 10 * seq <= 2 * n THEN 1 WHEN 10 * seq <= 5 * n THEN 2
            WHEN 10 * seq <= 9 * n THEN 3 ELSE 4 END AS tenure_years,
       DATE '2024-01-01' + ((seq - 1) // greatest(n // 365, 1))::INT AS purchase_date,
       purchase_date + 365 AS start_date,
       (purchase_date + 365 + to_months(12 * tenure_years))::DATE AS end_date,
       (100 * tenure_years)::DECIMAL(18, 2) AS premium,
       seq
FROM numbered

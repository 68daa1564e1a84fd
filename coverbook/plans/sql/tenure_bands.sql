-- Each vehicle's tenure under the planned shares.
WITH numbered AS (
  SELECT customer_id, vehicle_id, row_number() OVER (ORDER BY customer_id, vehicle_id) AS seq,
         count(*) OVER () AS n
  FROM vehicles
)
SELECT customer_id, vehicle_id, seq,
       CASE WHEN 10 * seq <= 2 * n THEN 1 WHEN 10 * seq <= 5 * n THEN 2
            WHEN 10 * seq <= 9 * n THEN 3 ELSE 4 END AS tenure_years
FROM numbered

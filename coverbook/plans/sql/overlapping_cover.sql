-- Two customers' policies that cover one vehicle on the same days.
SELECT a.vehicle_id, a.customer_id AS customer_a, b.customer_id AS customer_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start)::INT AS overlap_days
FROM policies a JOIN policies b ON a.vehicle_id = b.vehicle_id AND a.customer_id < b.customer_id
WHERE a.start_date < a.end_date AND b.start_date < b.end_date
  AND a.start_date < b.end_date AND b.start_date < a.end_date

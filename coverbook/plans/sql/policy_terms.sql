-- The standard cover dates beside the booked ones.
SELECT customer_id, vehicle_id, tenure_years, purchase_date,
       p.start_date AS booked_start_date, p.end_date AS booked_end_date,
       purchase_date + 365 AS start_date,
       (purchase_date + 365 + to_months(12 * tenure_years))::DATE AS end_date
FROM policies p

-- The list premium beside the booked one.
SELECT customer_id, vehicle_id, tenure_years, p.premium AS booked_premium,
       (100 * tenure_years::BIGINT)::DECIMAL(18, 2) AS premium
FROM policies p

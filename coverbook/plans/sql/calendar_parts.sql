-- The year, month and day of every sale.
SELECT customer_id, vehicle_id, purchase_date, year(purchase_date)::INT AS purchase_year,
       month(purchase_date)::INT AS purchase_month, day(purchase_date)::INT AS purchase_day
FROM policies

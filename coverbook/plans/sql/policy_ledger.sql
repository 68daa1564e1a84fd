-- Every policy with its derived columns.
SELECT *, day(purchase_date)::INT AS purchase_day, month(purchase_date)::INT AS purchase_month,
       365 * tenure_years AS tenure_days, (DATE '2026-02-28' - purchase_date)::INT AS days_elapsed
FROM policies

-- The three standing cohorts, labelled and stacked.
SELECT 'purchase_days' AS cohort, * FROM policies WHERE day(purchase_date) IN (7, 14, 21, 28)
UNION ALL
SELECT 'tenure_4', * FROM policies WHERE tenure_years = 4
UNION ALL
SELECT 'sale_year_2024', * FROM policies WHERE year(purchase_date) = 2024

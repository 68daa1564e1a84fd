-- The pooled daily rate, applied to the days since each sale.
SELECT sum(premium)::DECIMAL(28, 2) AS total_premium,
       (365 * sum(tenure_years))::BIGINT AS total_tenure_days,
       sum(DATE '2026-02-28' - purchase_date)::BIGINT AS total_days_elapsed,
       total_premium::DOUBLE / nullif(total_tenure_days, 0)::DOUBLE AS daily_premium,
       daily_premium * total_days_elapsed AS earned_premium,
       30 * daily_premium AS monthly_premium
FROM policies

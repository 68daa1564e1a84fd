-- The book's premium per day of term.
SELECT sum(premium)::DECIMAL(28, 2) AS total_premium,
       (365 * sum(tenure_years))::BIGINT AS total_tenure_days,
       total_premium::DOUBLE / nullif(total_tenure_days, 0)::DOUBLE AS daily_premium
FROM policies

-- Thirty days at the pooled daily rate.
SELECT 30 * sum(premium)::DOUBLE / nullif(365 * sum(tenure_years), 0)::DOUBLE AS monthly_premium
FROM policies

-- Claim cost by year and month.
SELECT year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month,
       sum(claim_amount)::DECIMAL(28, 2) AS total_claim_cost
FROM claims
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2

-- The Kaplan-Meier share of claim-free policies per tenure.
WITH exposed AS (
  SELECT p.customer_id, p.vehicle_id, tenure_years, start_date,
         least(end_date, DATE '2026-03-01') - start_date AS exposed_days,
         count(claim_date) AS claims, sum(claim_amount) AS cost, min(claim_date) AS first_claim
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
    AND claim_date >= start_date AND claim_date < end_date AND claim_date <= DATE '2026-02-28'
  WHERE start_date < end_date AND start_date <= DATE '2026-02-28'
  GROUP BY ALL
), durations AS (
  SELECT tenure_years, coalesce(first_claim - start_date, exposed_days - 1)::INT AS cover_day,
         count(*) AS policy_count, count(first_claim) AS first_claims
  FROM exposed
  GROUP BY 1, 2
), steps AS (
  SELECT tenure_years, cover_day,
         (SELECT sum(policy_count)::BIGINT FROM durations l
          WHERE l.tenure_years IS NOT DISTINCT FROM d.tenure_years AND l.cover_day >= d.cover_day
         ) AS at_risk,
         first_claims
  FROM durations d
  WHERE first_claims > 0
)
SELECT *, product(1 - first_claims / at_risk) OVER (PARTITION BY tenure_years ORDER BY cover_day)
            AS claim_free_share
FROM steps

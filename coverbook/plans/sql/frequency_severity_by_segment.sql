-- Claim frequency and severity by segment and territory.
WITH exposed AS (
  SELECT p.customer_id, p.vehicle_id, tenure_years, start_date,
         least(end_date, DATE '2026-03-01') - start_date AS exposed_days,
         count(claim_date) AS claims, sum(claim_amount) AS cost, min(claim_date) AS first_claim
  FROM policies p
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
    AND claim_date >= start_date AND claim_date < end_date AND claim_date <= DATE '2026-02-28'
  WHERE start_date < end_date AND start_date <= DATE '2026-02-28'
  GROUP BY ALL
)
SELECT coalesce(nullif(m.segment, ''), 'unknown') AS segment,
       coalesce(nullif(lower(trim(v.territory, ' ')), ''), 'unknown') AS territory,
       count(*) AS policy_count, sum(exposed_days)::DOUBLE / 365 AS exposure_years,
       sum(claims)::BIGINT AS claim_count, coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost,
       claim_count / exposure_years AS frequency,
       claim_cost::DOUBLE / nullif(claim_count, 0) AS severity
FROM exposed LEFT JOIN vehicles v USING (vehicle_id) LEFT JOIN vehicle_models m USING (model_id)
GROUP BY 1, 2

-- A credibility-weighted premium for each policy that ends within a year.
WITH experience AS (
  SELECT p.customer_id, p.vehicle_id, end_date, coalesce(m.segment, 'unknown') AS segment,
         CASE WHEN start_date < end_date
              THEN greatest(least(end_date, DATE '2026-03-01') - start_date, 0) ELSE 0 END AS days,
         count(claim_amount) AS claims, coalesce(sum(claim_amount), 0) AS cost
  FROM policies p
  LEFT JOIN vehicles v ON v.vehicle_id = p.vehicle_id
  LEFT JOIN vehicle_models m USING (model_id)
  LEFT JOIN claims c ON c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
    AND claim_amount > 0 AND claim_date BETWEEN start_date AND '2026-02-28' AND claim_date < end_date
  GROUP BY ALL
), rates AS (
  SELECT segment, coalesce(sum(claims) / nullif(sum(days), 0), 0) AS daily_claims,
         coalesce(sum(cost)::DOUBLE / nullif(sum(days), 0), 0) AS daily_cost
  FROM experience GROUP BY segment
), customers AS (
  SELECT customer_id, least(sqrt(sum(days * daily_claims) / 1082), 1) AS credibility,
         coalesce(sum(cost)::DOUBLE / nullif(sum(days * daily_cost), 0), 1) AS record
  FROM experience JOIN rates USING (segment) GROUP BY customer_id
)
SELECT customer_id, vehicle_id, end_date, segment, 365 * daily_cost AS base_premium, credibility,
       1 + credibility * (record - 1) AS experience_factor,
       base_premium * experience_factor AS renewal_premium
FROM experience JOIN rates USING (segment) JOIN customers USING (customer_id)
WHERE end_date BETWEEN '2026-03-01' AND '2027-02-28'

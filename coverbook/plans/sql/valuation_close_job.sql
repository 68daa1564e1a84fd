-- The report per tenure on the book and claims as they were known at the valuation date.
WITH orders AS (
  SELECT *, CASE WHEN regexp_full_match(trim(purchase_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND trim(purchase_date, ' ') >= '0001'
                 THEN try_cast(trim(purchase_date, ' ') AS DATE) END AS sale_day
  FROM policy_orders ANTI JOIN policies USING (customer_id, vehicle_id)
  WHERE received_at < '2026-03-01' AND customer_id IS NOT NULL AND vehicle_id IS NOT NULL
), issued AS (
  SELECT * FROM policies
  UNION ALL
  SELECT customer_id, vehicle_id, tenure_years, sale_day, sale_day + 365,
         (sale_day + 365 + to_months(12 * tenure_years))::DATE, 100 * tenure_years
  FROM orders WHERE tenure_years BETWEEN 1 AND 4 AND sale_day IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, vehicle_id ORDER BY received_at DESC, order_id DESC
  ) = 1
), deciding AS (
  SELECT * FROM policy_changes WHERE changed_at < '2026-03-01'
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, vehicle_id ORDER BY changed_at DESC, change_id DESC
  ) = 1
), amended AS (
  SELECT * FROM issued ANTI JOIN deciding USING (customer_id, vehicle_id)
  UNION ALL
  SELECT customer_id, vehicle_id, tenure_years, purchase_date, start_date, end_date, premium
  FROM deciding WHERE NOT cancelled
), reported AS (
  SELECT customer_id, vehicle_id, claim_amount, reported_at FROM claims
  UNION ALL
  SELECT customer_id, vehicle_id, claim_amount, reported_at FROM defect_claim_feed
  WHERE claim_amount IS NOT NULL AND claim_date IS NOT NULL
  UNION ALL
  SELECT customer_id, vehicle_id, claim_amount, reported_at FROM term_claim_feed
  WHERE claim_amount IS NOT NULL AND trim(claim_date, ' ') >= '0001'
    AND regexp_full_match(trim(claim_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(trim(claim_date, ' ') AS DATE) IS NOT NULL
), claimed AS (
  SELECT customer_id, vehicle_id, count(*) AS claims, sum(claim_amount) AS cost
  FROM reported WHERE reported_at < '2026-03-01' GROUP BY ALL
), book AS (
  SELECT *, (coalesce(premium, 0)::DECIMAL(28, 2) * 100)::HUGEINT AS cents,
         365 * tenure_years::BIGINT AS term,
         CASE WHEN start_date IS NOT NULL AND tenure_years >= 1
              THEN cents * least(greatest(DATE '2026-02-28' - start_date, 0), term) // term
              ELSE 0 END AS earned
  FROM amended LEFT JOIN claimed USING (customer_id, vehicle_id)
  WHERE purchase_date IS NULL OR purchase_date <= '2026-02-28'
)
SELECT tenure_years, count(*) AS policy_count, coalesce(sum(claims), 0)::BIGINT AS claim_count,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS written_premium,
       (sum(earned)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS earned_premium,
       (written_premium - earned_premium)::DECIMAL(28, 2) AS unearned_premium,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost,
       claim_cost::DOUBLE / nullif(earned_premium, 0)::DOUBLE AS earned_loss_ratio,
       (10000 * count(*) FILTER (claims IS NULL AND end_date > '2026-02-28'))::DECIMAL(28, 2)
         AS liability
FROM book
GROUP BY tenure_years

-- Every feed row with its status.
WITH feeds AS (
  SELECT 'defect' AS feed, customer_id, vehicle_id, claim_date,
         claim_amount::DECIMAL(18, 2) AS claim_amount, claim_type, reported_at
  FROM defect_claim_feed
  UNION ALL
  SELECT 'term', customer_id, vehicle_id,
         CASE WHEN regexp_full_match(trim(claim_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND trim(claim_date, ' ') >= '0001'
              THEN try_cast(trim(claim_date, ' ') AS DATE) END,
         claim_amount, claim_type, reported_at
  FROM term_claim_feed
)
SELECT f.*,
       CASE WHEN f.customer_id IS NULL OR f.vehicle_id IS NULL THEN 'missing_key'
            WHEN claim_date IS NULL THEN 'bad_date'
            WHEN claim_amount IS NULL THEN 'bad_amount'
            WHEN p.customer_id IS NULL THEN 'no_policy'
            ELSE 'accepted' END AS status
FROM feeds f
LEFT JOIN policies p ON p.customer_id = f.customer_id AND p.vehicle_id = f.vehicle_id

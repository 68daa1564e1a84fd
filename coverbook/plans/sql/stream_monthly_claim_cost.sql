-- Monthly claim counts and cost over both feeds.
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
SELECT year(claim_date)::INT AS claim_year, month(claim_date)::INT AS claim_month,
       count(*) FILTER (feed = 'defect') AS defect_claims,
       count(*) FILTER (feed = 'term') AS term_claims,
       coalesce(sum(claim_amount), 0)::DECIMAL(28, 2) AS total_claim_cost
FROM feeds
GROUP BY 1, 2

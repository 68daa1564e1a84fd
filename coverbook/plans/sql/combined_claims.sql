-- Both claim feeds in one shape.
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

-- The claims that no policy covers on their date.
WITH judged AS (
  SELECT c.customer_id, c.vehicle_id, claim_date, claim_amount, claim_type,
         CASE WHEN p.customer_id IS NULL THEN 'no_policy'
              WHEN claim_date IS NULL OR start_date IS NULL OR end_date IS NULL THEN 'missing_date'
              WHEN claim_date < start_date THEN 'before_start'
              WHEN claim_date >= end_date THEN 'after_end' END AS reason,
         CASE reason WHEN 'before_start' THEN start_date - claim_date
                     WHEN 'after_end' THEN claim_date - end_date + 1 END::INT AS days_outside
  FROM claims c
  LEFT JOIN policies p ON p.customer_id = c.customer_id AND p.vehicle_id = c.vehicle_id
)
SELECT * FROM judged WHERE reason IS NOT NULL

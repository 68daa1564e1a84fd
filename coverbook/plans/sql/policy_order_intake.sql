-- Every order's status, with dates and premium for those accepted.
WITH sent AS (
  SELECT DISTINCT order_id, customer_id, vehicle_id, tenure_years, received_at,
         CASE WHEN regexp_full_match(trim(purchase_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND trim(purchase_date, ' ') >= '0001'
              THEN try_cast(trim(purchase_date, ' ') AS DATE) END AS sale_day
  FROM policy_orders
), checked AS (
  SELECT o.*,
         CASE WHEN o.customer_id IS NULL OR o.vehicle_id IS NULL THEN 'missing_key'
              WHEN o.tenure_years IS NULL OR o.tenure_years NOT BETWEEN 1 AND 4 THEN 'bad_tenure'
              WHEN sale_day IS NULL THEN 'bad_date'
              WHEN p.customer_id IS NOT NULL THEN 'already_booked' END AS fault
  FROM sent o
  LEFT JOIN policies p ON p.customer_id = o.customer_id AND p.vehicle_id = o.vehicle_id
), decided AS (
  SELECT *, fault IS NULL AND row_number() OVER (
           PARTITION BY customer_id, vehicle_id, fault ORDER BY received_at DESC, order_id DESC
         ) = 1 AS accepted
  FROM checked
)
SELECT order_id,
       CASE WHEN accepted THEN 'accepted' ELSE coalesce(fault, 'superseded') END AS status,
       customer_id, vehicle_id, tenure_years,
       CASE WHEN accepted THEN sale_day END AS purchase_date,
       purchase_date + 365 AS start_date,
       CASE WHEN accepted THEN (start_date + to_months(12 * tenure_years))::DATE END AS end_date,
       CASE WHEN accepted THEN (100 * tenure_years)::DECIMAL(18, 2) END AS premium
FROM decided

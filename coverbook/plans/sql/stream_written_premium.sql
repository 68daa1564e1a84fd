-- Premium by sale month and tenure, from each policy's last valid order.
WITH sent AS (
  SELECT DISTINCT order_id, customer_id, vehicle_id, tenure_years, received_at,
         CASE WHEN regexp_full_match(trim(purchase_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND trim(purchase_date, ' ') >= '0001'
              THEN try_cast(trim(purchase_date, ' ') AS DATE) END AS sale_day
  FROM policy_orders
), counted AS (
  SELECT *
  FROM sent
  WHERE customer_id IS NOT NULL AND vehicle_id IS NOT NULL AND tenure_years BETWEEN 1 AND 4
    AND sale_day IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, vehicle_id ORDER BY received_at DESC, order_id DESC
  ) = 1
)
SELECT date_trunc('month', sale_day)::DATE AS sale_month, tenure_years, count(*) AS policy_count,
       (100 * tenure_years * count(*))::DECIMAL(28, 2) AS written_premium
FROM counted
GROUP BY 1, 2

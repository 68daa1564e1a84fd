-- The book after each policy's deciding change.
WITH deciding AS (
  SELECT *
  FROM policy_changes
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, vehicle_id ORDER BY changed_at DESC, change_id DESC
  ) = 1
)
SELECT customer_id, vehicle_id, tenure_years, purchase_date, start_date, end_date, premium,
       change_id AS last_change_id
FROM deciding
WHERE NOT cancelled
UNION ALL
SELECT *, NULL FROM policies ANTI JOIN deciding USING (customer_id, vehicle_id)

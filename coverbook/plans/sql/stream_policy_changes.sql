-- Each amended policy's latest change.
SELECT customer_id, vehicle_id, change_id, changed_at, cancelled,
       tenure_years, purchase_date, start_date, end_date, premium
FROM policy_changes
QUALIFY row_number() OVER (
  PARTITION BY customer_id, vehicle_id ORDER BY changed_at DESC, change_id DESC
) = 1

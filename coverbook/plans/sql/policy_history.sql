-- Every version of every policy.
WITH versions AS (
  SELECT *, row_number() OVER (
           PARTITION BY customer_id, vehicle_id ORDER BY changed_at, change_id
         ) AS version
  FROM (SELECT DISTINCT * FROM policy_changes)
  UNION ALL BY NAME
  SELECT *, 0 AS version, false AS cancelled FROM policies
)
SELECT customer_id, vehicle_id, version, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id, vehicle_id ORDER BY version) AS valid_to,
       cancelled, tenure_years, purchase_date, start_date, end_date, premium
FROM versions

-- The open and the claim-free policies, counted afresh at every month end.
WITH months AS (
  SELECT last_day(unnest(generate_series(
           date_trunc('month', min(purchase_date)), DATE '2026-02-01', INTERVAL 1 MONTH
         ))) AS month_end
  FROM policies
), book AS (
  SELECT customer_id, vehicle_id, purchase_date, end_date, min(reported_at)::DATE AS first_report
  FROM policies LEFT JOIN claims USING (customer_id, vehicle_id)
  GROUP BY ALL
)
SELECT month_end, count(customer_id) AS open_policies,
       count(customer_id) FILTER (first_report IS NULL OR first_report > month_end)
         AS unclaimed_policies,
       (10000 * unclaimed_policies)::DECIMAL(28, 2) AS liability
FROM months LEFT JOIN book ON purchase_date <= month_end AND end_date > month_end
GROUP BY 1

-- Each sale day's defect rate against that of all other days.
WITH started AS (
  SELECT day(purchase_date)::INT AS purchase_day,
         EXISTS (
           SELECT 1 FROM claims c
           WHERE c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id AND claim_type = 1
         ) AS defective
  FROM policies p
  WHERE purchase_date IS NOT NULL AND start_date <= DATE '2026-02-28'
), sale_days AS (
  SELECT purchase_day, count(*) AS n, count(*) FILTER (defective) AS defects,
         nullif(sum(n) OVER () - n, 0) AS m, sum(defects) OVER () - defects AS other_defects,
         sum(defects) OVER () / sum(n) OVER () AS pooled
  FROM started
  GROUP BY 1
)
SELECT purchase_day, n AS policy_count, defects AS defective_policies,
       defects / n AS defect_rate, other_defects / m AS other_rate,
       (defect_rate - other_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)), 0)
         AS z_score
FROM sale_days

-- Each batch's defect rate against that of its model's other batches.
WITH batches AS (
  SELECT model_id, date_trunc('month', build_date)::DATE AS build_month, count(*) AS n,
         count(*) FILTER (vehicle_id IN (SELECT vehicle_id FROM claims WHERE claim_type = 1))
           AS defects
  FROM vehicles
  WHERE model_id IS NOT NULL AND build_date IS NOT NULL
    AND vehicle_id IN (SELECT vehicle_id FROM policies WHERE start_date <= DATE '2026-02-28')
  GROUP BY 1, 2
), compared AS (
  SELECT *, sum(n) OVER same_model - n AS m, sum(defects) OVER same_model - defects AS other_defects
  FROM batches
  WINDOW same_model AS (PARTITION BY model_id)
)
SELECT model_id, build_month, n AS vehicle_count, defects AS defective_vehicles,
       defects / n AS batch_rate, other_defects / nullif(m, 0) AS other_rate,
       defects >= 5 AND m > 0 AND defects * m >= 2 * other_defects * n AS alert
FROM compared

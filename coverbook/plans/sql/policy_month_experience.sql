-- Each policy's exposure, earnings and claims per month, summed day by day.
WITH versions AS (
  SELECT *, changed_at::DATE AS valid_from,
         lead(changed_at::DATE) OVER (
           PARTITION BY customer_id, vehicle_id ORDER BY changed_at NULLS FIRST, change_id
         ) AS valid_to
  FROM (SELECT * FROM policy_changes UNION ALL BY NAME SELECT *, false AS cancelled FROM policies)
), days AS (
  SELECT *, unnest(range(start_date, least(end_date, DATE '2026-03-01'), INTERVAL 1 DAY))::DATE
              AS claim_date
  FROM versions WHERE NOT cancelled AND start_date < end_date
), claimed AS (
  SELECT customer_id, vehicle_id, claim_date, count(*) AS claims, sum(claim_amount) AS cost
  FROM claims GROUP BY ALL
)
SELECT customer_id, vehicle_id, date_trunc('month', claim_date)::DATE AS month_start,
       arg_max_null(days.tenure_years, claim_date) AS tenure_years,
       count(*)::INTEGER AS exposed_days,
       sum(CASE WHEN days.tenure_years >= 1
                THEN coalesce(premium, 0)::DOUBLE / (365 * days.tenure_years) ELSE 0 END)
         AS earned_premium,
       coalesce(sum(claims), 0)::BIGINT AS claim_count,
       coalesce(sum(cost), 0)::DECIMAL(28, 2) AS claim_cost
FROM days LEFT JOIN claimed USING (customer_id, vehicle_id, claim_date)
WHERE coalesce(claim_date >= valid_from, true) AND coalesce(claim_date < valid_to, true)
GROUP BY customer_id, vehicle_id, month_start

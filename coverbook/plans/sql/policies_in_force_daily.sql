-- The policies in force, counted from every covered day.
WITH covered_days AS (
  SELECT tenure_years, start_date, count(*) AS policy_count, sum(premium) AS premium,
         start_date + unnest(range(end_date - start_date))::INT AS cover_date
  FROM policies
  GROUP BY tenure_years, start_date, end_date
)
SELECT cover_date, tenure_years, sum(policy_count)::BIGINT AS policies_in_force,
       coalesce(sum(premium), 0)::DECIMAL(28, 2) AS premium_in_force,
       coalesce(sum(policy_count) FILTER (start_date = cover_date), 0)::BIGINT AS policies_starting
FROM covered_days
GROUP BY 1, 2

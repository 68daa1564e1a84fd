-- One flat claim per claim-free policy.
SELECT count(*) AS unclaimed_policies, (10000 * count(*))::DECIMAL(28, 2) AS liability
FROM policies p
WHERE NOT EXISTS (
  SELECT 1 FROM claims c WHERE c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
)

-- The policies without a claim.
SELECT *
FROM policies p
WHERE NOT EXISTS (
  SELECT 1 FROM claims c WHERE c.customer_id = p.customer_id AND c.vehicle_id = p.vehicle_id
)

-- The exchange loses nothing, so its result is the claim table.
SELECT * FROM claims
